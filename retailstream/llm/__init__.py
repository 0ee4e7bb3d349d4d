"""LLM training data preparation: filtering, deduplication, mixing, chat formatting and archiving.

Each operator reads only the specified columns. Other columns pass through unchanged, except that an output column
overwrites an existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
