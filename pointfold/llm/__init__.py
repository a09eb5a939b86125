"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. ``jobs`` applies its operators to the corpus tables.
"""
