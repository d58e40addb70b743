"""Operators for preparing text corpora: filtering, removal of copies, extraction, mixing, tokens."""

import sys

from pyspark import cloudpickle

# Functions that run in executors travel with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
