"""Operators that turn a raw text corpus into training data for a language model.

Nothing else in the library depends on this subpackage. Its operators read documents from the
columns `doc_id` and `text`. Words are delimited by spaces, tabs and line breaks.
"""
