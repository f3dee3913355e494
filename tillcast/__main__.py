"""The entry point for `python -m tillcast` and for spark-submit."""

from tillcast.cli import main

if __name__ == "__main__":
    main()
