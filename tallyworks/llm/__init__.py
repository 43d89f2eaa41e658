"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise:

* Null text is treated as empty, and text is never truncated.
* Every input row is processed, including duplicate rows and rows with a null id. Null ids sort last.
* Empty input produces an empty DataFrame with the usual output schema.
* Extra columns may have any name. Reports ignore them, and filters pass them through unchanged.
"""
