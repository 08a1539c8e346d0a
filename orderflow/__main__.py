"""CLI entry point: ``python -m orderflow`` or ``spark-submit orderflow/__main__.py``."""

from orderflow.cli import main

if __name__ == "__main__":
    main()
