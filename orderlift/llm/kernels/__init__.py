"""Executor-side kernels that the operators run within a task, on one bounded batch or group.

These modules are pickled by value and shipped to the executors, so they must not import anything
from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
