"""Column builders: indicators, the exponential moving average scan, hashing."""
