"""Text preparation for language model training: deduplication, filtering, formatting, mixing and tokenization.

The rest of the library does not depend on this package.
"""
