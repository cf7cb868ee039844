"""Operators that prepare a text corpus for training a language model.

See ``documents`` for the input schema most operators expect and how they handle edge-case rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
