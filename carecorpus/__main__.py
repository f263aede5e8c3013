"""CLI entry point for `python -m carecorpus` and `spark-submit`."""

from carecorpus.cli import main

main()
