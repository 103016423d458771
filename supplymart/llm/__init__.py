"""Prepare a text corpus for language model training: filtering, deduplication, search, sharding and packing.

Documents are DataFrames with `doc_id` and `text` columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
