"""Entry point for running the CLI as ``python -m lumigrid``."""

import sys

from lumigrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
