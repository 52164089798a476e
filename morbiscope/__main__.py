"""CLI entry point for `python -m morbiscope` and `spark-submit`."""

import sys

from morbiscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
