"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, conversations or
vectors; ``queries`` applies them to the stored tables. Nothing else in the
library imports this subpackage.
"""
