"""Text preprocessing for language model training: extraction, filtering, deduplication, search and packing.

Nothing else in the library depends on this package. See ``README.md`` in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
