"""Text corpus preparation for language model training. The rest of the package does not depend on this subpackage.

All operators take documents with ``doc_id`` and ``text`` columns and apply the same input rules:

* Null text is treated as an empty string, and text is never truncated.
* Rows with a null ``doc_id`` are dropped.
* Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
* Other columns are ignored regardless of their names, and empty input produces empty output.
"""
