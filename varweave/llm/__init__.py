"""Operators and jobs that prepare text corpora for language-model training.

Functions of this package that run in Spark tasks are sent along with the
task, so the executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
