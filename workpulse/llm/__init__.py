"""Operators for preparing language-model training data: text scoring, de-duplication, mixing and sharding."""
