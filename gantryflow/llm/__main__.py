"""Run the corpus commands with ``python -m gantryflow.llm`` or ``spark-submit``."""

from gantryflow.llm.cli import main

main()
