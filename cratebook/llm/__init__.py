"""Prepare a text corpus for language model training: filter, deduplicate, mix, format and tokenize.

Operators take DataFrames and read only the columns they specify, which avoids name collisions with
other columns. Operators that filter or repeat documents preserve all input columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
