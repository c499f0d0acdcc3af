"""Column expressions using only Spark built-ins: parsing, rounding, time, JSON and geometry."""
