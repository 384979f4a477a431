"""Readers and cleaners for the input tables."""
