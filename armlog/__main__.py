"""CLI entry point: run ``python -m armlog`` or pass this file to ``spark-submit``."""

from armlog.cli import main

if __name__ == "__main__":
    main()
