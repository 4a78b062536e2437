"""Prepare text corpora for language-model training: filtering, deduplication, mixing, tokenization and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some also read ``lang``
and ``source``. Those that return documents pass all other columns through, overwriting one only if an output column
has the same name. Each operator's docstring describes how it handles nulls, empty texts and duplicate rows. Empty
input always produces an empty result.
"""
