"""Domain-independent cluster utilities for shared storage, scratch space and data skew."""
