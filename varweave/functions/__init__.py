"""Column expressions shared by every job: text, keys, INFO and scores."""
