"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames of documents (``doc_id``, ``text``
and any other columns); :mod:`aeroflux.llm.jobs` applies each one to a
``documents`` table. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent there whole, so executors don't
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
