"""Operators that prepare text and embeddings for training language models.

Spark handles partitioning, shuffles and joins; within each task, NumPy and Arrow process bounded batches of rows.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
