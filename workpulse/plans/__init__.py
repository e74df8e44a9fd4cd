"""End-to-end jobs: each reads a dataset folder and returns (and may write) a result."""
