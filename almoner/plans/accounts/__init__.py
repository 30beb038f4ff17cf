"""Ingestion of account CSV files, with strict validation and an audit trail."""
