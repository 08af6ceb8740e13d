"""Run a job with ``python -m tallario``, or pass this file to ``spark-submit``."""

import sys

from tallario.cli import main

if __name__ == "__main__":
    sys.exit(main())
