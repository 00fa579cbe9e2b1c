"""Operators for preparing language-model training text, each a function over a documents table.

A documents table has ``doc_id`` (unique) and ``text``; other columns are
carried along or ignored.  ``queries`` holds the ready-made jobs over a folder
of tables.
"""
