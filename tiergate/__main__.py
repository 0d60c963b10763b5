"""CLI entry point: `python -m tiergate --help`."""

import sys

from tiergate.cli import main

if __name__ == "__main__":
    sys.exit(main())
