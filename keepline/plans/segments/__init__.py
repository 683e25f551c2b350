"""Jobs that score and segment buyers."""
