"""Text corpus preprocessing for language model training.

- ``toxicity``, ``url_filter``, ``licenses``: document filtering.
- ``near_duplicates``, ``decontamination``: deduplication and removal of benchmark data.
- ``pii``, ``secrets``: detection and redaction of sensitive data.
- ``warc``, ``top_k``, ``packing``: web archives, exact vector search and sequence packing.
- ``queries``: predefined queries over a folder of Parquet tables.

Document operators behave like ``withColumns``: they preserve all input rows and columns and add
their result columns, replacing any with the same name. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
