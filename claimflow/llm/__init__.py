"""Text-corpus preparation for language-model training: filtering, deduplication, packing, encoding.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and works on whole texts.
"""
