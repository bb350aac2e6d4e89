"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packaging.

No other part of the library imports this package.
"""
