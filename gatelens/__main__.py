"""Run as ``python -m gatelens``, or pass this file to ``spark-submit``."""

from gatelens.cli import main

main()
