"""Entry point for ``python -m candlehouse`` and ``spark-submit``."""

import sys

from candlehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
