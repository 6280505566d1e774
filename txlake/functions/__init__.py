"""Column expressions: lenient casts, phone handling, timestamps as text."""
