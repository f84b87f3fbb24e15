"""Text corpus preparation for language-model training.

The operators take document DataFrames with a long `doc_id` and a string `text` column. Nothing
else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only NumPy, Arrow and the tokenizer installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
