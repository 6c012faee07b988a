"""Operators that prepare text corpora and embeddings for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
