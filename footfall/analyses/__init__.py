"""Batch analyses of stored events, implemented as `DataFrame -> DataFrame` transformations.

Each analysis excludes rows with nulls in its required columns. Duplicate rows are counted
separately.
"""
