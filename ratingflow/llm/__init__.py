"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization, sharding and sequence packing.

Operators read only ``doc_id`` and ``text`` unless configured otherwise, so additional columns may have
any name. Null text is treated as empty, and input text is never truncated.
"""
