"""Operators that prepare document and conversation corpora for language-model training.

Each module holds one operator with its general interface; ``queries`` applies
them to the ``documents``, ``labels`` and ``conversations`` tables of a folder.
"""
