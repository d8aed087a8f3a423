"""Spark jobs for repeated field surveys of submerged aquatic vegetation (SAV)."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialised with their tasks.
# Executors need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
