"""Column expressions: text cleaning, lenient casts and scoring formulas."""
