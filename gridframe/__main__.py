"""CLI entry point. Run with ``python -m gridframe``, or pass this file to ``spark-submit``."""

import sys

from gridframe.cli import main

sys.exit(main())
