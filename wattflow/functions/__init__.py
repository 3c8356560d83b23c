"""Column expressions: message decoding, flattening and value checks."""
