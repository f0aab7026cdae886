"""Operators that turn a raw text corpus into training data for language models.

Each operator has its own module and works on any DataFrame with the required columns. ``jobs``
applies them to a directory of tables. Nothing else in the library depends on this package.
"""
