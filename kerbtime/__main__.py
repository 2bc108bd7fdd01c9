"""CLI entry point for ``python -m kerbtime`` and ``spark-submit``."""

import sys

from kerbtime.cli import main

sys.exit(main())
