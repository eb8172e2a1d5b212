"""Preparing text, vectors and chats for training language models.

Each module holds one operator as functions over DataFrames; ``queries``
applies them to the tables of a folder.  Nothing else in the package
imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
