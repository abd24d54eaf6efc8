"""Reusable DataFrame operators: cleaning, auditing, numbering, bounded broadcasts."""
