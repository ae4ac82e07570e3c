"""CLI entry point for ``python -m wireloom`` and ``spark-submit wireloom/__main__.py``."""

from wireloom.cli import main

main()
