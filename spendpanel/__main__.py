"""Entry point for ``python -m spendpanel`` and for ``spark-submit``."""

from spendpanel.cli import main

if __name__ == "__main__":
    main()
