"""Reusable `DataFrame -> DataFrame` transformations.

Operators expect the event time in `ts` and, where order matters, a tie-breaker in `seq`. None of
them sends all rows for a key to a single task; each module documents how it handles hot keys.
"""
