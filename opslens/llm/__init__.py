"""Operators for preparing training text: language, duplicates, leaks, secrets, licences, tokens and packing.

Every operator takes a DataFrame of texts and returns one; ``jobs`` applies them to
the tables of a data set. Nothing else in the library imports this package.
"""
