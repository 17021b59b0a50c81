"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* each input row produces one output row, so duplicate rows get identical results and empty input stays empty;
* other columns pass through, except that an output column overwrites an existing column of the same name.
"""

from salesmill.parallel import register_module_by_value

register_module_by_value(__name__)
