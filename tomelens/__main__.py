"""CLI entry point for ``python -m tomelens`` and ``spark-submit``."""

import sys

from tomelens.cli import main

if __name__ == "__main__":
    sys.exit(main())
