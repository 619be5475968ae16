"""Column expressions for raw text parsing, wall-clock arithmetic and planar geometry."""
