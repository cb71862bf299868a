"""``python -m leadflow``: see ``leadflow.cli``."""

import sys

from leadflow.cli import main

sys.exit(main())
