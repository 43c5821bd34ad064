"""CLI entry point for the corpus jobs."""

from touchline.cli import main
from touchline.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
