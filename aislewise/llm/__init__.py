"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this subpackage. Its operators read the columns listed in
their docstrings and are unaffected by any extra columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
