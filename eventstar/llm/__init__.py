"""Operators for preparing text, chat and vector data for language models.

Functions of this package that run inside tasks travel to the executors with the job, so
the package only has to be installed where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
