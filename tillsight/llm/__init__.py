"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it."""

import sys

from pyspark import cloudpickle

# Pickle models and their helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
