"""CLI entry point for `python -m railbeat` and `spark-submit`."""

from railbeat.cli import main

if __name__ == "__main__":
    main()
