"""CLI entry point, also used as the ``spark-submit`` application file."""

import sys

from chartlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
