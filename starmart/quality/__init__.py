"""Raw data quality checks: profiling, key audits, validation with quarantine, reconciliation."""
