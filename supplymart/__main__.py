"""Entry point for `python -m supplymart` and spark-submit."""

import sys

from supplymart.cli import main

if __name__ == "__main__":
    sys.exit(main())
