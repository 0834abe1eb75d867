"""Entry point for ``python -m ticketgrid.llm`` and ``spark-submit``."""

from ticketgrid.llm.cli import main

if __name__ == "__main__":
    main()
