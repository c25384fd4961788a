"""LLM training data preparation from web crawls: extraction, filtering, deduplication and packing.

Document operators read an integer `doc_id` column and a `text` column, and handle edge cases consistently:

- Null text is treated as an empty string. Texts are processed in full, regardless of length.
- Rows are keyed by their ID and a 64-bit hash of their text, so null and duplicate IDs are safe.
  Results include both as `doc_id` and `text_hash`, and `frames.join_to_documents` joins them back to the input.
- Duplicate rows are counted once per occurrence, and each occurrence gets a result.
- Other columns are never read, regardless of name. When an operator returns its input columns, a
  result column overwrites any input column with the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
