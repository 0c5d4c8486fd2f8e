"""Text preprocessing for LLM training: archives, filtering, deduplication and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text``. Nothing else in the library depends on this
subpackage.
"""
