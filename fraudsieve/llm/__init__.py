"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string. Operators that add columns
preserve every input row and column, but overwrite input columns that share a name with an output column. Empty
input produces an empty result with the usual schema. Intermediate tables are written to ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
