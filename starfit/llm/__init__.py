"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

Operators take DataFrames with ``doc_id`` and ``text`` columns. The rest of the library does not
import them.
"""
