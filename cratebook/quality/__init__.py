"""Data profiling, audits and reconciliation for the raw layer."""
