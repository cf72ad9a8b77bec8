"""Text corpus preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Operators read only the specified columns, so other columns may have any name. Ids are integers.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
