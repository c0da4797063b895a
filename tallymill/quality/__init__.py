"""Stage 5: data quality checks, reporting, and audits for diagnosing failed checks."""
