"""Entry point for `python -m neurotab` and `spark-submit neurotab/__main__.py`."""

from neurotab.cli import main

main()
