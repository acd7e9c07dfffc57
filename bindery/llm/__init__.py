"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and reads only its documented columns. Other columns can have any
name: reports omit them and filters pass them through unchanged. Texts are never truncated, and an
empty input produces an empty result. ``queries`` applies the operators to the stored corpus
tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
