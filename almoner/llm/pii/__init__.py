"""PII detection and redaction using fixed patterns and a semi-Markov conditional random field."""
