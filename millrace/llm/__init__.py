"""Operators that turn a document collection into language-model training data.

Each module holds one operator with its own general interface, and a thin query
that runs it with production parameters over a folder of tables. Document
operators take a DataFrame with ``doc_id`` and ``text``; other columns are
carried or ignored. Unless a docstring says otherwise, a null text counts as an
empty one, equal rows are separate documents, and an empty table gives an empty
result with the same columns.
"""
