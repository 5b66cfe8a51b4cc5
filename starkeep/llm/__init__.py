"""Operators that turn crawled text into training data for language models.

Each operator takes and returns DataFrames and has a predefined query in `queries`. Nothing else in
the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
