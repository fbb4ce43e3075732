"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (or of web pages) and
works on DataFrames of any size.  ``queries`` applies them to a folder of
tables.

Shared conventions:

* Columns that an operator adds replace input columns of the same name; all
  other input columns pass through.  Names starting with ``__`` are used
  inside the operators.
* A null text counts as an empty one.
* Words are runs of characters other than the space and U+0009 to U+000D.
"""
