"""Prepare a text corpus for training language models.

The operators take a DataFrame of *documents* with an integer `doc_id` column and a `text` column.
They read no other columns unless documented, so extra columns may have any name. `queries` applies
each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so this package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
