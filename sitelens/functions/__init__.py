"""Column functions: text parsing and geodesy."""
