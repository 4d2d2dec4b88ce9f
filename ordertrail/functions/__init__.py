"""Column expressions: text, time, number, JSON and CSV helpers, and the validation rules."""
