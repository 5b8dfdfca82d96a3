"""CLI entry point for ``python -m candlewick`` and ``spark-submit candlewick/__main__.py``."""

import sys

from candlewick.cli import main

sys.exit(main())
