"""General-purpose DataFrame operators shared across domains."""
