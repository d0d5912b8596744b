"""Corpus CLI entry point for ``python -m tabflow.llm`` and ``spark-submit``."""

import sys

from tabflow.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
