"""The NumPy arithmetic that a task applies to its own bounded block of rows."""
