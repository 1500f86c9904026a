"""CLI entry point for ``python -m gantryflow`` and ``spark-submit``."""

from gantryflow.cli import main

main()
