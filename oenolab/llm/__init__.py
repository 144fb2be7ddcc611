"""Preparing text corpora for language-model training: extraction, deduplication, filtering, packing.

Operators take DataFrames of documents (``doc_id``, ``text``) or pages and return DataFrames. Their
results are the same at every size, and each states how it treats NULL, empty and repeated rows.
"""
