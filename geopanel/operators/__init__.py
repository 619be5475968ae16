"""Generic distributed operators, independent of permit and complaint data."""
