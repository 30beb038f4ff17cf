"""Donor reports beyond the mart: rankings, retention, history and predictive scores."""
