"""Operators that turn a corpus of documents and web pages into training data for language models.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies them to whole tables. Nothing else in the library imports
this subpackage.
"""
