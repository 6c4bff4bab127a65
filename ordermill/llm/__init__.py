"""Text preprocessing for language model training: filtering, deduplication, scoring and mixing.

Operators take and return DataFrames. Documents have a bigint ``doc_id`` and a ``text`` column.
Columns added by an operator replace input columns of the same name; all other columns pass
through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
