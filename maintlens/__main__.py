"""Entry point for ``python -m maintlens`` and ``spark-submit``."""

from maintlens.cli import main

main()
