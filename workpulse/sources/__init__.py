"""Readers and writers for task exports and derived tables."""
