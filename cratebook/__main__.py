"""Entry point for ``python -m cratebook`` and for ``spark-submit``."""

import sys

from cratebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
