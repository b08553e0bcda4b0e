"""NumPy kernels that run inside tasks, on one Arrow batch or one bounded block at a time.

They import nothing from the rest of the package and are pickled by value with the calling task, so
executors need NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
