"""Column expressions: strict text parsing, wall-clock time, exact rounding, labels and distance."""
