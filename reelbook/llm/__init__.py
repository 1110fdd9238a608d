"""Operators that turn a text corpus into training data for language models.

They filter, deduplicate, decontaminate, tokenize and archive documents and web pages. Nothing
else in the library depends on this package.
"""
