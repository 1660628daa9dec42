"""KPI tables. All exclude facts with an unknown store or product, so their totals reconcile."""
