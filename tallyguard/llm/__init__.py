"""Operations that prepare text corpora for training: deduplication, scans, classifiers, tokens and packing.

Every operator takes a DataFrame and the names of the columns it needs, reads only those, and
returns a DataFrame, so further columns never clash with its own.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
