"""Entry point for ``python -m reelbook`` and ``spark-submit``."""

import sys

from reelbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
