"""NumPy routines that run inside tasks, on one bounded block of texts or vectors at a time.

They are pickled by value with the calling task, so executors do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
