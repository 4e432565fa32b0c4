"""Column-level helpers: scalar conversions and reproducible random draws."""
