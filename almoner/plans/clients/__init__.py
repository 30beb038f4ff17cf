"""Cross-client jobs: imports, warehouse export and record sync."""
