"""Jobs that turn a table of raw documents into language-model training data.

Each module holds one operator that takes a DataFrame of documents; ``queries``
applies them to the tables of a folder.  Nothing outside this subpackage
depends on it.
"""
