"""Column expressions: day numbers and calendar parts, archive batch times,
change-envelope parsing and encoding."""
