"""CLI entry point. Run as `python -m hexastat`, or pass this file to `spark-submit`."""

import sys

from hexastat.cli import main

if __name__ == "__main__":
    sys.exit(main())
