"""Operators that prepare text corpora for language-model training.

Functions of this package that run inside tasks travel with the job, so
executors need Python and its libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
