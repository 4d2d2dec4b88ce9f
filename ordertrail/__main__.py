"""CLI entry point for ``python -m ordertrail`` and ``spark-submit``."""

import sys

from ordertrail.cli import main

sys.exit(main())
