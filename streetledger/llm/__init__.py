"""Operators that prepare a text corpus for training language models.

All operators handle edge cases as follows; each operator's docstring lists any additional rules.

- Null text is treated as an empty string. Texts are never truncated.
- `doc_id` identifies a document. Duplicate rows get the same result. A row with a null id is
  identified by its text and sorts after all ids below 2^62. Different texts that share an id are
  evaluated, cleaned and retained independently; only dataset mixing treats them as one unit.
- Empty input produces an empty result with the usual schema.
- Only the documented columns are read. Reports drop all other columns, and filters pass them
  through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
