"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. Its task code is pickled by value and
shipped with each job, so executors need only numpy, pyarrow, sentencepiece, tokenizers and xxhash.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
