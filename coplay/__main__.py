"""Entry point for ``python -m coplay`` and for ``spark-submit``."""

import sys

from coplay.cli import main

if __name__ == "__main__":
    sys.exit(main())
