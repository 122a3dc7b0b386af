"""Entry point for ``python -m channelmart`` and for spark-submit."""

import sys

from channelmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
