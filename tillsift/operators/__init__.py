"""Transformations and reports that take DataFrames and return a DataFrame.

Operators that detect hot keys or join their input to its own aggregates scan some columns more than once. Pass them
materialized tables, or checkpoint inputs that are expensive to compute.
"""
