"""Data quality: pass/fail checks, data profiles for manual review, and cross-layer audits."""
