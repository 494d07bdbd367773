"""Column expressions shared by the line parsers."""
