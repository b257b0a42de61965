"""Command-line entry point for ``python -m phrasemill``."""

import sys

from phrasemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
