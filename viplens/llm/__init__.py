"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface; `jobs` has the
ready-made jobs over a folder of tables.
"""
