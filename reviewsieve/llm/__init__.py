"""Operators that prepare a corpus of documents for training a language model.

Nothing else in the library depends on this package. Its Python functions are pickled by value and shipped with each
task, so executors need the third-party dependencies but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
