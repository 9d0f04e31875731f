"""Column cleaners for landing text.

Every function takes a ``Column`` (or a column name) and returns a ``Column``
built only from Spark's built-in expressions, so cleaning stays inside
whole-stage code generation and never leaves the JVM.  Malformed values give
NULL instead of raising, with or without ANSI mode, because every parse goes
through a ``try_`` form or is guarded by a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Anchored pattern an e-mail address must match to be kept (Java regex; its
# "$" also matches just before a final line terminator).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

# A plain decimal or exponent literal with optional surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Optional sign, digits with an optional fraction (either side of the point
# may be empty), optional surrounding white space.
INTEGER_TEXT_PATTERN = r"^\s*[+-]?\d*\.?\d*\s*$"

# The naira sign, the currency of the landing amounts.
NAIRA = "₦"

# Category folds used by the gold loads: (label when matched, ...), default.
CLAIM_STATUS = (("approved", "Approved"), ("pending", "Pending")), "Rejected"
POLICY_STATUS = (("active", "Active"), ("pending", "Pending")), "Inactive"
GENDER = (("MALE", "Male"), ("FEMALE", "Female")), "Unknown"

# Severity levels of an incident, lowest first.
SEVERITY_ORDER = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: ColumnOrName) -> Column:
    """Strip ASCII spaces at both ends, then capitalise each space-separated word.

    The rest of each word is lower-cased; tabs and inner spaces stay.
    ``"  port  HARCOURT "`` gives ``"Port  Harcourt"``.
    """
    return F.initcap(F.trim(_col(c)))


def upper_case(c: ColumnOrName) -> Column:
    """Strip ASCII spaces at both ends and upper-case by Unicode rules."""
    return F.upper(F.trim(_col(c)))


def map_category(
    c: ColumnOrName,
    labels: tuple[tuple[str, str], ...],
    default: str,
    fold: str = "lower",
) -> Column:
    """Map a closed label set, ignoring case but not padding.

    ``labels`` pairs the folded text with its output label; anything else,
    NULL included, gets ``default``.
    """
    folded = F.lower(_col(c)) if fold == "lower" else F.upper(_col(c))
    expr = None
    for key, label in labels:
        expr = (F.when(folded == key, label) if expr is None
                else expr.when(folded == key, label))
    return expr.otherwise(default)


def claim_status(c: ColumnOrName) -> Column:
    """Approved, Pending, else Rejected (NULL and padded values included)."""
    return map_category(c, *CLAIM_STATUS, fold="lower")


def policy_status(c: ColumnOrName) -> Column:
    """Active, Pending, else Inactive (NULL and padded values included)."""
    return map_category(c, *POLICY_STATUS, fold="lower")


def gender(c: ColumnOrName) -> Column:
    """Male, Female, else Unknown; ``M`` and ``F`` are Unknown too."""
    return map_category(c, *GENDER, fold="upper")


def valid_email(c: ColumnOrName) -> Column:
    """Keep the value unchanged when it is a plausible address, else NULL."""
    col = _col(c)
    return F.when(col.rlike(EMAIL_PATTERN), col)


def parse_date(c: ColumnOrName, fmt: str) -> Column:
    """Parse one strict date format; padding and impossible dates give NULL."""
    return F.try_to_date(_col(c), fmt)


def parse_date_any(c: ColumnOrName, fmts: tuple[str, ...]) -> Column:
    """The first of several strict formats that parses."""
    return F.coalesce(*[parse_date(c, f) for f in fmts])


def to_double(c: ColumnOrName) -> Column:
    """A decimal or exponent literal, padding allowed, as double; else NULL."""
    col = _col(c)
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))


def to_int(c: ColumnOrName) -> Column:
    """Integer text, fraction truncated toward zero, when it fits 32 bits.

    ``"12.7"`` gives 12, ``".5"`` gives 0; ``"1e2"``, ``"12 months"`` and
    overflow give NULL.
    """
    col = _col(c)
    as_decimal = F.trim(col).try_cast("decimal(38,18)")
    return F.when(col.rlike(INTEGER_TEXT_PATTERN), as_decimal.try_cast("int"))


def to_string(c: ColumnOrName) -> Column:
    """Keep an identifier as text, with its leading zeros."""
    return _col(c).cast("string")


def parse_grouped_number(c: ColumnOrName) -> Column:
    """Remove every comma, then parse as a number; a currency sign gives NULL."""
    return to_double(F.regexp_replace(_col(c), ",", ""))


def parse_currency(c: ColumnOrName) -> Column:
    """Remove every naira sign and comma, then parse as a number.

    ``"-₦1,200.50"`` gives -1200.5; other currency signs give NULL.
    """
    return to_double(F.regexp_replace(_col(c), f"[{NAIRA},]", ""))


def severity_rank(c: ColumnOrName) -> Column:
    """1 to 4 for LOW to CRITICAL (already cleaned), NULL for anything else."""
    col = _col(c)
    expr = None
    for i, level in enumerate(SEVERITY_ORDER, start=1):
        expr = F.when(col == level, i) if expr is None else expr.when(col == level, i)
    return expr


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def exact_sum(c: ColumnOrName) -> Column:
    """Sum of a money column as an exact decimal, returned as double.

    Summing decimals makes the total independent of the order in which
    partitions are combined, so reruns and other engines agree to the cent.
    """
    return F.sum(_col(c).try_cast("decimal(38,6)")).cast("double")
