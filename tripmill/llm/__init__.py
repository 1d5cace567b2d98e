"""Text preprocessing for language-model training: filtering, deduplication, scans, mixing and token output.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, a word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return; positions are zero-based; and spans are half-open intervals, ``[start, end)``.

Texts are compared using hashes of at least 64 bits, so "exact" means "barring a hash collision".
"""
