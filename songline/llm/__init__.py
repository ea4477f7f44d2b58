"""Training-data operators over document, benchmark and embedding tables.

Each module holds one operator with a general interface and the job that applies it to a folder of
tables. Functions that run on executors are shipped by value, so executors need the third-party
libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
