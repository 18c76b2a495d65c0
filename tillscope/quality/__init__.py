"""Data quality checks: raw table profiling, cross-table reconciliation and anomaly alerts."""
