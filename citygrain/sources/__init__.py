"""Readers and writers. All path and file format handling belongs in this package."""

import sys

from pyspark import cloudpickle

# Pickle the decoders by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
