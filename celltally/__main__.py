"""Entry point for ``python -m celltally`` and ``spark-submit``."""

import sys

from celltally.cli import main

sys.exit(main())
