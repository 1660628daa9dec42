"""Data quality: delivery cleaning, audits, reconciliation and profiling."""
