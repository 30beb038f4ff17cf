"""Repair conversations so that their turns follow a valid order. See ``repair`` for the entry points."""
