"""``python -m clickstar``: see :mod:`clickstar.cli`."""

import sys

from clickstar.cli import main

sys.exit(main())
