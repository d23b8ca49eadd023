"""Spark operators for preparing language model training corpora.

Each operator has its own module, and ``jobs`` applies them to the tables in a data directory.
Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
