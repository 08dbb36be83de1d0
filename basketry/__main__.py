"""CLI entry point for ``python -m basketry`` and ``spark-submit``."""

import sys

from basketry.cli import main

sys.exit(main())
