"""Nonprofit filings and grants: golden documents and the funding network."""
