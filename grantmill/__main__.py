"""CLI entry point for ``python -m grantmill`` and ``spark-submit``."""

import sys

from grantmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
