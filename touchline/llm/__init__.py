"""Operators that turn raw text, pages, conversations and embeddings into training data."""
