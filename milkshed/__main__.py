"""Entry point for ``python -m milkshed`` and ``spark-submit``."""

import sys

from milkshed.cli import main

if __name__ == "__main__":
    sys.exit(main())
