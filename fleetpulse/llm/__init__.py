"""Training data preparation for language models: filtering, deduplication, mixing and packing.

Each module implements one operator, and `queries` applies them to a directory of tables. The rest
of the library does not depend on this package.

Operators that add columns preserve all input columns, except that an output column replaces an
input column of the same name. Operators that return a new table read only their documented columns.
Intermediate results are written to `spark.checkpoint.dir` and survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
