"""Read-only data quality checks and audits for source deliveries, raw records, the quarantine and the marts."""
