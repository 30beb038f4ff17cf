"""Toxic passage detection and document toxicity scoring. The entry points are in ``scoring``."""
