"""Operators for preparing text corpora: filtering, de-duplication, search,
mixing, sharding, tokenization and web archives.

Nothing else in the library imports this subpackage.
"""
