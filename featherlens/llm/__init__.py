"""Preparation of text corpora for language-model training: sharding, deduplication, filtering, tokens, packing.

Every operator takes and returns DataFrames. A document is a row with an integer `doc_id` and a `text`; a null
text counts as an empty one unless the operator says otherwise, and rows that repeat the same `doc_id` and
`text` count as one document that shares one fate.
"""
