"""Column expressions: vectors, report cleaning and buckets, text, JSON and wall-clock time."""
