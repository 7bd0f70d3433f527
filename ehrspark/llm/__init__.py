"""Operators that prepare text, embeddings and conversations as training data.

Each module holds one operator with its own interface; ``queries`` runs each
operator over the tables of a folder.  Of this subpackage, the others
use only ``storage``.
"""
