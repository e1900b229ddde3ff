"""Column expressions, seeded draws and the NumPy network kernel used inside Arrow stages."""
