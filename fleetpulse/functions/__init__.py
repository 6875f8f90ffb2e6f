"""Column expression helpers for exact rounding, UTC time arithmetic and string handling."""
