"""Run a job: ``python -m ratingflow --help``."""

import sys

from ratingflow.cli import main

sys.exit(main())
