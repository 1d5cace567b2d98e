"""CLI entry point for ``python -m tripmill`` and ``spark-submit``."""

import sys

from tripmill.cli import main

sys.exit(main())
