"""Entry point for `python -m streetledger` and `spark-submit`."""

from streetledger.cli import main

if __name__ == "__main__":
    main()
