"""Entry point for `python -m daybook` and for `spark-submit`."""

from daybook.cli import main

if __name__ == "__main__":
    main()
