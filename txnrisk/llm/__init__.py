"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library imports this subpackage. See `README.md` in this directory for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
