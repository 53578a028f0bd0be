"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its general interface and the job that
applies it to a folder of tables. Nothing outside this package imports it.

Functions that run in tasks travel with the job, so executors need the
libraries they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
