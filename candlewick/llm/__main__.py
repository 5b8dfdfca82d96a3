"""CLI entry point for ``python -m candlewick.llm``."""

from candlewick.llm.cli import main

main()
