"""Entry point for ``python -m swipewatch`` and ``spark-submit``."""

from swipewatch.cli import main

if __name__ == "__main__":
    main()
