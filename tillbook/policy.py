"""Business policy configuration: cleaning rules, currencies and report thresholds."""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.parsing import parse_integer, equals_number
from tillbook.functions.text import is_missing

# Order statuses with special handling. String comparisons are always exact.
COMPLETED = "completed"
REFUNDED = "refunded"
TEST = "test"

# Sentinel value that the source sends when the price is unknown.
PLACEHOLDER_PRICE = 999999

# Amounts are reported in the base currency; foreign currencies are converted to it.
BASE_CURRENCY = "EUR"
FOREIGN_CURRENCIES = ("RON",)

# The revenue table covers these categories, for countries strictly above this EUR threshold.
REVENUE_CATEGORIES = ("Books", "Electronics")
REVENUE_THRESHOLD = 40000

# Standard reject reasons in order of precedence. DUPLICATE_ROW applies to all copies but the first.
DUPLICATE_ROW = "duplicate row"
TEST_ORDER = "test order"
MISSING_CATEGORY = "missing category"
MISSING_CUSTOMER = "missing customer id"
INVALID_QUANTITY = "invalid quantity"
PLACEHOLDER = "placeholder price"


@dataclass(frozen=True)
class Rule:
    """A validation rule that quarantines raw lines for which `broken()` is true.

    `setting` distinguishes rules with the same reason, so a table built with a different setting
    is detected as stale.
    """

    reason: str
    broken: Callable[[], Column]
    setting: str | float = ""

    @classmethod
    def from_sql(cls, reason: str, predicate: str) -> Rule:
        """Create a rule from a Spark SQL predicate over the raw columns."""
        return cls(reason, lambda: F.expr(predicate), predicate)


def standard_rules(
    test_status: str = TEST, placeholder_price: float = PLACEHOLDER_PRICE
) -> tuple[Rule, ...]:
    """Return the standard cleaning rules in order of precedence.

    Refunds and free items are valid history and pass. Unparseable quantities and prices also pass:
    they become null when cast and appear in the cast failure report.
    """
    return (
        Rule(TEST_ORDER, lambda: F.col("status") == test_status, test_status),
        Rule(MISSING_CATEGORY, lambda: is_missing("category")),
        Rule(MISSING_CUSTOMER, lambda: is_missing("customer_id")),
        Rule(INVALID_QUANTITY, lambda: parse_integer("qty") <= 0),
        Rule(
            PLACEHOLDER,
            lambda: equals_number("unit_price", placeholder_price),
            placeholder_price,
        ),
    )


RULES = standard_rules()


@dataclass(frozen=True)
class Expected:
    """Expected results of a refresh, with `None` for unknown values.

    The two metrics have a relative tolerance of `deviation`, and all listed countries must qualify.
    """

    customers: int | None = None
    grand_total_eur: float | None = None
    countries: Sequence[str | None] | None = None
    deviation: float = 0.1

    def limits(self, value: int) -> tuple[int, int]:
        """Return the inclusive integer bounds of the tolerance range around `value`."""
        tolerance = int(abs(value) * Fraction(str(self.deviation)))
        return value - tolerance, value + tolerance


@dataclass(frozen=True)
class Policy:
    """Business rules shared by all steps of a job to keep them consistent.

    Monetary totals include lines that have one of the `statuses` and are in EUR or one of the
    `currencies`. Of those, lines in `categories` make up the revenue compared with `threshold`.
    """

    rules: tuple[Rule, ...] = RULES
    currencies: tuple[str, ...] = FOREIGN_CURRENCIES
    statuses: tuple[str, ...] = (COMPLETED,)
    categories: tuple[str, ...] = REVENUE_CATEGORIES
    threshold: float = REVENUE_THRESHOLD
    expected: Expected = Expected()

    def __post_init__(self) -> None:
        _require_distinct(
            "reject reason", [DUPLICATE_ROW, *(rule.reason for rule in self.rules)]
        )
        _require_distinct("currency", [BASE_CURRENCY, *self.currencies])

    @classmethod
    def from_file(cls, path: str) -> Policy:
        """Load a policy from a TOML file, using defaults for omitted settings.

        The `[rules]` table maps additional reject reasons to SQL predicates over the raw columns.
        They apply after the standard rules, in file order. `[expected]` holds the fields of
        `Expected`.
        """
        with open(path, "rb") as file:
            config = tomllib.load(file)

        def pop_strings(key: str, default: tuple[str, ...]) -> tuple[str, ...]:
            value = config.pop(key, default)
            return (value,) if isinstance(value, str) else tuple(value)

        rules = standard_rules(
            config.pop("test_status", TEST),
            config.pop("placeholder_price", PLACEHOLDER_PRICE),
        )
        custom_rules = tuple(
            Rule.from_sql(*rule) for rule in config.pop("rules", {}).items()
        )
        policy = cls(
            rules=rules + custom_rules,
            currencies=pop_strings("currencies", FOREIGN_CURRENCIES),
            statuses=pop_strings("statuses", (COMPLETED,)),
            categories=pop_strings("categories", REVENUE_CATEGORIES),
            threshold=config.pop("threshold", REVENUE_THRESHOLD),
            expected=Expected(**config.pop("expected", {})),
        )
        if config:
            raise ValueError(f"Unknown settings in {path}: {', '.join(config)}")
        return policy

    @property
    def threshold_cents(self) -> int:
        """The revenue threshold in cents, the unit used for aggregation."""
        return round(self.threshold * 100)


def _require_distinct(label: str, names: list[str]) -> None:
    if len(set(names)) < len(names):
        raise ValueError(f"Each {label} may be given once only: {names}")


DEFAULT_POLICY = Policy()
