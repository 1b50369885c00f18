"""Column expressions: text conversions, score rounding and bands, message decoding."""
