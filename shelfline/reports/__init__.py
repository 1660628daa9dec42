"""Standard business reports on sales, stock and suppliers.

Unlike the KPIs, each report depends only on the master tables that supply its labels or prices, and
groups by the category and supplier stored on the fact records.
"""
