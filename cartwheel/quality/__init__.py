"""Data quality rules, gates, profiling and reconciliation."""
