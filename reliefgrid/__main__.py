"""CLI entry point for ``python -m reliefgrid`` and ``spark-submit``."""

import sys

from reliefgrid.cli import main

sys.exit(main())
