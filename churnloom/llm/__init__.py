"""Corpus preprocessing for language model training: filtering, deduplication, packing and file formats.

Nothing else in the library depends on this subpackage.
"""
