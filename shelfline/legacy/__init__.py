"""The legacy analysis, retained because reports still depend on its metrics.

It applies less cleaning than the warehouse: conflicting rows for a key and unknown IDs are kept,
and a missing ``units_received`` defaults to zero.
"""
