"""CLI entry point for `python -m balcao` and `spark-submit`."""

from balcao.cli import main

if __name__ == "__main__":
    main()
