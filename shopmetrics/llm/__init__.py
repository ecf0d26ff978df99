"""Text preparation for language model training: filtering, deduplication, mixing, packing and export.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors need only the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
