"""Generic DataFrame operators, independent of the funding domain.

All of them assume skewed data, where a single key may hold a third of the rows.
"""
