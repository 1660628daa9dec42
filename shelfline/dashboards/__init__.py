"""Dashboard datasets, pre-aggregated for every filter combination.

A null in a filter column means "all". Ratios are computed from each combination's own sums, never
by averaging other rows.
"""
