"""CLI entry point for `python -m tallymill` and `spark-submit`."""

import sys

from tallymill.cli import main

sys.exit(main())
