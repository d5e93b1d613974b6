"""Operators that prepare large text collections for language-model training.

Each module holds one operator; ``jobs`` applies them to a data folder.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
