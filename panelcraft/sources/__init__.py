"""Readers for delivered extracts and lookup tables."""
