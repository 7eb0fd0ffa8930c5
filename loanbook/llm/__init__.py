"""Preparing text for language-model training: extraction, filtering, de-duplication and encoding.

Every operator takes DataFrames and column names and leaves the partitioning,
shuffling and recovery to Spark.  ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the jobs that use them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
