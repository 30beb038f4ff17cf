"""Contact entity resolution: identify records that refer to the same person."""
