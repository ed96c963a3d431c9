"""CLI entry point for `python -m churnloom` and spark-submit."""

from churnloom.cli import main

if __name__ == "__main__":
    main()
