"""CLI entry point for `python -m rallyhouse` and spark-submit."""

from rallyhouse.cli import main

if __name__ == "__main__":
    main()
