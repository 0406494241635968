"""Entry point for `python -m fathomark` and spark-submit."""

from fathomark.cli import main

if __name__ == "__main__":
    main()
