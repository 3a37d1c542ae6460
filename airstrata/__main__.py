"""Entry point: run ``python -m airstrata JOB ...`` or pass this file to ``spark-submit``."""

from airstrata.cli import main

if __name__ == "__main__":
    main()
