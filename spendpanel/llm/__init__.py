"""Operators that prepare a text corpus for training language models.

Each operator reads only the columns listed in its docstring, so extra columns never conflict.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
