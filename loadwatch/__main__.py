"""CLI entry point for `python -m loadwatch` and `spark-submit`."""

from loadwatch.cli import main

if __name__ == "__main__":
    main()
