"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Each operator takes and returns DataFrames. ``queries`` applies them to the corpus tables. The rest of the library
does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is serialized with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
