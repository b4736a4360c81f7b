"""Entry point for ``python -m gleanery`` and for ``spark-submit``."""

from gleanery.cli import main

main()
