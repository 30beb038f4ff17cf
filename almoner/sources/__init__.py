"""Reading raw data and storing results."""
