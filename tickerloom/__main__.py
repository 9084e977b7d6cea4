"""CLI entry point for ``python -m tickerloom`` and ``spark-submit``."""

import sys

from tickerloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
