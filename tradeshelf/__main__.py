"""CLI entry point for ``python -m tradeshelf`` and ``spark-submit``."""

import sys

from tradeshelf.cli import main

if __name__ == "__main__":
    sys.exit(main())
