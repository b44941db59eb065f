"""Entry point for `python -m clickmart` and for `spark-submit`."""

from clickmart.cli import main

if __name__ == "__main__":
    main()
