"""Jobs: each reads a data folder and runs one query end to end."""
