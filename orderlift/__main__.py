"""Entry point for ``python -m orderlift`` and ``spark-submit``."""

from orderlift.cli import main

if __name__ == "__main__":
    main()
