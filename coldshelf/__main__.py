"""Entry point for ``python -m coldshelf`` and for ``spark-submit``."""

import sys

from coldshelf.cli import main

if __name__ == "__main__":
    sys.exit(main())
