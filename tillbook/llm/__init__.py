"""Training corpus preparation: cleaning, deduplication, filtering, archive handling and tokenization.

Nothing else in tillbook imports this package. See `README.md` in this directory for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy, pyarrow and regex installed but not tillbook.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
