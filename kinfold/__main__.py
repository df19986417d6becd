"""Entry point for `python -m kinfold` and for `spark-submit`."""

import sys

from kinfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
