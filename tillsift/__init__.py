"""Build analytics-ready tables from dirty, replayed and late-arriving point-of-sale data with Spark."""

from tillsift.policy import DEFAULT_POLICY, QualityPolicy, Rule
from tillsift.sources.warehouse import Warehouse

__all__ = ["DEFAULT_POLICY", "QualityPolicy", "Rule", "Warehouse"]
