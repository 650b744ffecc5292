"""Corpus preprocessing for LLM training: filtering, near-duplicate detection, PII handling, tokenisation and sharding.

A corpus is a DataFrame with an integer `doc_id` column and a string `text` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes decode to the replacement character;
- text of any length is processed without truncation;
- other columns are never read, so their names cannot collide. Operators that compute document metadata drop them,
  and those that filter or rewrite documents pass them through;
- an empty corpus produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
