"""Column-level scalar functions: text cleaning, number and date parsing, rounding."""
