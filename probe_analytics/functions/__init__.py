"""Column expressions: stamp and flag patterns, report text, wall-clock helpers."""
