"""Prepare text corpora for language-model training: extract, filter, deduplicate, scrub and mix.

Operators take and return DataFrames; ``jobs`` applies each to a directory of tables. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
