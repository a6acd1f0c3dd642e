"""Text preprocessing for language-model training: filtering, deduplication, tokenisation, packing and search.

Operators take and return DataFrames; :mod:`tickloom.llm.queries` applies them to a data directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
