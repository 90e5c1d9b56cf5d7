"""CLI entry point for `python -m editpulse` and `spark-submit`."""

from editpulse.cli import main

if __name__ == "__main__":
    main()
