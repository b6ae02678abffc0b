"""Entry point for ``python -m scanledger`` and ``spark-submit``."""

from scanledger.cli import main

if __name__ == "__main__":
    main()
