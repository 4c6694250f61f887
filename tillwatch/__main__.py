"""Entry point for ``python -m tillwatch`` and for ``spark-submit``."""

from tillwatch.cli import main

if __name__ == "__main__":
    main()
