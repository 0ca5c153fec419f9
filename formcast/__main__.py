"""CLI entry point for ``python -m formcast`` and ``spark-submit``."""

import sys

from formcast.cli import main

sys.exit(main())
