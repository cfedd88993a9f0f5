"""Operators that prepare a text corpus for training language models.

Nothing else in Tillbook depends on this subpackage. Each module contains one operator or a shared
helper, and `queries` applies the operators to the tables in a data folder.
"""
