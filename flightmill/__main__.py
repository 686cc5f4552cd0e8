"""Entry point for ``python -m flightmill`` and for ``spark-submit``."""

import sys

from flightmill.cli import main

sys.exit(main())
