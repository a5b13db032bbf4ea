"""Reading stored tables and raw drops, and writing or reading text reports."""
