"""Training data preparation for language models: corpus filtering, deduplication, scoring, mixing and tokenization.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
