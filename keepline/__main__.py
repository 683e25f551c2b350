"""Entry point for ``python -m keepline`` and ``spark-submit``."""

import sys

from keepline.cli import main

if __name__ == "__main__":
    sys.exit(main())
