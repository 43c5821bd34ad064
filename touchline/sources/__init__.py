"""Readers for input tables and delivered files, and storage for output tables."""
