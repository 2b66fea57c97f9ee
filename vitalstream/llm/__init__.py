"""Operators that turn web pages and raw text into training data for language models.

Each operator takes a DataFrame of documents, reads only ``doc_id`` and ``text``, and returns one row per input
row. Unless its docstring says otherwise, it handles edge cases as follows:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Documents are keyed by id and text together, and ordered by id (nulls last), then by a hash of the text.
- Rows with the same id and text count as one document, and each of them gets that document's result.
- Texts are never truncated. Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.

:mod:`vitalstream.llm.jobs` applies the operators to the tables in a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
