"""Preparing text corpora for language-model training: filtering, deduplication, mixing and sharding.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text), ``labels`` (doc_id,
quality, toxic). Each module holds one operator that takes and returns
DataFrames, and a job that applies it to a folder of such tables.
"""
