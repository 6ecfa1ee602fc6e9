"""Entry point for `python -m settlebook` and for spark-submit."""

import sys

from settlebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
