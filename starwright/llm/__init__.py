"""Text corpus preprocessing for LLM training: cleaning, deduplication, redaction and tokenization.

Nothing else in the library depends on this package. Its functions are pickled by value,
so executors need only the third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
