"""Corpus preprocessing for language model training, from crawled pages to packed token sequences.

The rest of the library does not depend on this package. See ``README.md`` in this directory for each operator.
"""
