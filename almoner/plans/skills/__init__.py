"""Skill proficiency and learning interest analytics, built from skill-by-person sheets."""
