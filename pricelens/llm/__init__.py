"""Operators that prepare training text: filtering, deduplication, extraction, scoring and mixing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, which need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
