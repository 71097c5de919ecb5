"""Preparation of text corpora for language-model training.

Each module holds one operator on documents or web pages, together with the
query that applies it to a folder of tables. Nothing else in the library
depends on this package.
"""
