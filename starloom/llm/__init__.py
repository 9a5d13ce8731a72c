"""Operators that turn crawled documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* null text is treated as empty, and text is never truncated;
* reports have one row per input row, even for duplicate rows, duplicate ids and null ids;
* empty input produces an empty result with the usual schema;
* extra columns of any name are excluded from reports and pass through filters unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
