"""Operators that turn a text corpus into training data: filter, deduplicate, mix, shard, tokenize.

Nothing else in dockwind imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
