"""LLM training data preparation: filtering, deduplication, mixing and packing.

Nothing else in the library imports this subpackage. See its ``README.md`` for an overview.
"""

import sys

from pyspark import cloudpickle

# Serialize code with each task, so executors need the dependencies installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
