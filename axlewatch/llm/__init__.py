"""Operators that turn a text corpus into training data for language models.

Spark handles partitioning and shuffles; NumPy and Arrow handle the computation within each batch of rows.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
