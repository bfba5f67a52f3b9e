"""Column-level helpers: parsing of raw text, day arithmetic, scaling, hashing."""
