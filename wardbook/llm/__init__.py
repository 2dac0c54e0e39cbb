"""LLM training data preparation: filtering, deduplication, tokenization, formatting and packing.

Unless documented otherwise, ``docs`` is a DataFrame with an integer ``doc_id`` and a string
``text``, and null text is treated as empty. Nothing else in wardbook imports this package.
"""
