"""Column expressions: value cleaning, symbol parsing, dates, signal rules and text."""
