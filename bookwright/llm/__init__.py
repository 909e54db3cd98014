"""Operators that prepare text corpora for language-model training.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and:

* Each input row is a document and produces one output row, even with duplicate rows or ids. Empty input gives empty
  output.
* Null text is treated as empty, and a null id sorts before all other ids. Texts are never truncated.
* Other columns pass through. An input column with the same name as an output column is overwritten.
"""
