"""CLI entry point for `python -m pacelake` and `spark-submit pacelake/__main__.py`."""

import sys

from pacelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
