"""Entry point for `python -m registerflow` and for spark-submit."""

import sys

from registerflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
