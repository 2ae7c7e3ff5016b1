"""Column expressions: exact integer ratios, Python-literal parsing, labels and dates."""
