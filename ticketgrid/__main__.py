"""Entry point for ``python -m ticketgrid`` and ``spark-submit``."""

import sys

from ticketgrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
