"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Every input row counts as one document, even
if its ``doc_id`` is null or duplicated, and null text is treated as an empty string. When an operator
passes input columns through, its output columns overwrite any input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
