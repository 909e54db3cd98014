"""Entry point for ``python -m bookwright`` and ``spark-submit``."""

from bookwright.cli import main

if __name__ == "__main__":
    main()
