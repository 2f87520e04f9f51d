"""Operators for preparing text corpora: scanning, fingerprinting, tokenising, mixing and archiving.

Each module holds one operator on DataFrames; ``tessera.llm.queries`` applies them to stored
tables.  Nothing else in the library imports this subpackage.
"""
