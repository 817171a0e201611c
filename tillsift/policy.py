"""Validation rules, lateness thresholds and quality limits. Jobs take a policy and default to `DEFAULT_POLICY`."""

import json
from dataclasses import dataclass

from tillsift.functions.text import is_missing_sql


@dataclass(frozen=True)
class Rule:
    """A validation rule. A row fails when the SQL predicate `fails_when` evaluates to true on its typed columns."""

    label: str
    fails_when: str


PRICE_FORMAT_RULE = Rule("Invalid unit_price format", "unit_price IS NULL")
PRICE_VALUE_RULE = Rule("Invalid unit_price value", "unit_price <= 0")

# The validation rules in order of precedence. Their labels are the values of `invalid_reason`.
DEFAULT_RULES = (
    Rule("Missing transaction_id", is_missing_sql("transaction_id")),
    Rule("Missing product_id", is_missing_sql("product_id")),
    Rule("Invalid quantity format", "quantity IS NULL"),
    Rule("Invalid quantity value", "quantity <= 0"),
    PRICE_FORMAT_RULE,
    PRICE_VALUE_RULE,
    Rule("Missing transaction_time", "transaction_time IS NULL"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Validation rules, lateness thresholds in whole minutes, and exclusive limits on late and invalid percentages."""

    rules: tuple[Rule, ...] = DEFAULT_RULES
    late_minutes: int = 120
    very_late_minutes: int = 1440
    late_pct_limit: float = 10
    invalid_pct_limit: float = 5

    @classmethod
    def from_json(cls, text: str) -> "QualityPolicy":
        """Parse a policy from a JSON object with any subset of its fields. `rules` maps labels to predicates, in order."""
        fields = json.loads(text)
        if "rules" in fields:
            fields["rules"] = tuple(
                Rule(label, fails_when) for label, fails_when in fields["rules"].items()
            )
        return cls(**fields)

    def __post_init__(self) -> None:
        if not self.rules:
            raise ValueError("a policy needs at least one rule")
        if self.very_late_minutes < self.late_minutes:
            raise ValueError("very_late_minutes must not be below late_minutes")


DEFAULT_POLICY = QualityPolicy()
