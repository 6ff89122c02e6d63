"""Operators for preparing text and vectors as training data.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to whole tables.  Nothing outside this package imports it.
"""
