"""Entry point for ``python -m starfit`` and ``spark-submit``."""

from starfit.cli import main

main()
