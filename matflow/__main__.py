"""CLI entry point for `python -m matflow` and `spark-submit matflow/__main__.py`."""

import sys

from matflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
