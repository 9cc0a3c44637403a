"""Entry point for `python -m ticketmill` and spark-submit."""

import sys

from ticketmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
