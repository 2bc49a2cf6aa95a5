"""Readers of the shop's tables and raw files, and the writers the jobs store results with."""
