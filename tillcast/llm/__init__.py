"""Operators that turn a raw text corpus into training data for language models.

Each operator reads only the columns listed in its docstring, so extra input columns never collide with its own.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
