"""Entry point for ``python -m starfit.llm``."""

from starfit.llm.cli import main

main()
