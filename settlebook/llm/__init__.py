"""Text corpus preparation for language model training: filter, deduplicate, mix and pack.

Operators take a documents table with an integer `doc_id` and a `text` column. They read only the
columns they reference, so additional columns can have any name. Rows that share a `doc_id` are
treated as duplicates of one document. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
