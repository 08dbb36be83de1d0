"""NumPy kernels that run inside Spark tasks on one bounded chunk of data at a time.

Each kernel emits partial counts to avoid a row explosion, such as one row per basket and candidate itemset.
Spark partitions the input, then shuffles and sums the partial counts.
"""

import sys

from pyspark import cloudpickle

# Serialize the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
