"""Operators that prepare text corpora for language-model training.

Each module holds one operator over ``documents`` (``doc_id, text, lang, source, n_chars``) or
``pages`` (``page_id, url, html``) and the query that applies it to a folder of tables. Operators
take and return DataFrames; columns that they do not need are passed through or ignored.
"""
