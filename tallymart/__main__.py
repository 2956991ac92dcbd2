"""Run a job with ``python -m tallymart``, or pass this file to ``spark-submit``."""

from tallymart.cli import main

if __name__ == "__main__":
    main()
