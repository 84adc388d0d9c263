"""Column expressions: record shapes, item labels, CSV field parsing."""
