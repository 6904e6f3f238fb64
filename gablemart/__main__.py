"""Entry point for ``python -m gablemart`` and ``spark-submit``."""

import sys

from gablemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
