"""Column expressions: dates, document keys, nested values and Russian text analysis."""
