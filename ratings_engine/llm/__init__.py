"""Operators that prepare text for training language models.

Functions of this subpackage that run on executors are shipped by value, so a
cluster needs numpy and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
