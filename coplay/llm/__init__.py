"""LLM training data preparation: extraction, filtering, deduplication and tokenization.

The rest of the library does not depend on this package.
"""
