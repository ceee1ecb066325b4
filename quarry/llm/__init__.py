"""Preparation of text corpora for training language models, one module per operation.

Functions that run in tasks are sent to the executors with their code, which therefore need only
the libraries that these modules import and no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
