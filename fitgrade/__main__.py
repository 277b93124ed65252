"""CLI entry point for ``python -m fitgrade`` and ``spark-submit``."""

from fitgrade.cli import main

main()
