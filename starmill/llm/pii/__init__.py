"""PII detection and redaction: regex patterns generate candidate spans, and gradient-boosted trees classify them."""
