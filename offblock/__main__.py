"""Entry point for `python -m offblock` and for `spark-submit`."""

from offblock.cli import main

if __name__ == "__main__":
    main()
