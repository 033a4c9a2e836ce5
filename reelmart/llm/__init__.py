"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. ``queries`` provides a built-in job for each
operator, and ``documents`` defines the document key they all use.
"""
