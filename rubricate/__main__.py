"""Entry point for ``python -m rubricate`` and ``spark-submit``."""

import sys

from rubricate.cli import main

if __name__ == "__main__":
    sys.exit(main())
