"""The nine gold table definitions: declared schema and column rules.

Each ``GoldSpec`` says how one landing table becomes one gold table: the
typed schema the table is declared with, the cleaning rule of every column
that is rewritten, whether the table is created once or replaced on every
load, and which schema mode the overwrite uses.  ``clean`` applies the rules
in a single projection; it never adds, drops or reorders rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from aurum.functions import cleaners as C
from aurum.operators.frames import derive_column, replace_columns, select_columns

Rule = Callable[[], Column]


@dataclass(frozen=True)
class GoldSpec:
    """How one landing table is cleaned into one gold table."""

    table: str
    landing: str
    key: str
    schema: str
    rules: dict[str, Rule]
    create: str = "create"          # "create" if absent, or "replace" on each load
    write_mode: str = "enforce"     # "enforce", "merge" or "replace"
    initial_schema: str | None = None
    keep: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in self.schema.split(",")]

    @property
    def output_columns(self) -> list[str]:
        return self.columns + [c for c in self.keep if c not in self.columns]


CUSTOMER = GoldSpec(
    table="customer",
    landing="raw_customer",
    key="CustomerID",
    schema=("CustomerID string, FullName string, Gender string, DOB date, City string, "
            "Country string, Email string, Phone string, JoinDate date"),
    rules={
        "DOB": lambda: C.parse_date("DOB", "dd/MM/yyyy"),
        "JoinDate": lambda: C.parse_date("JoinDate", "dd/MM/yyyy"),
        "Gender": lambda: C.gender("Gender"),
        "Email": lambda: C.valid_email("Email"),
        "City": lambda: C.title_case("City"),
        "Country": lambda: C.title_case("Country"),
        "FullName": lambda: C.title_case("FullName"),
        "Phone": lambda: C.to_string("Phone"),
    },
)

AGENT = GoldSpec(
    table="agent",
    landing="raw_agent",
    key="AgentID",
    schema="AgentID string, AgentName string, Region string, HireDate date, PerformanceRating double",
    rules={
        "HireDate": lambda: C.parse_date("HireDate", "dd/MM/yyyy"),
        "Region": lambda: C.title_case("Region"),
        "AgentName": lambda: C.title_case("AgentName"),
        "PerformanceRating": lambda: C.to_double("PerformanceRating"),
    },
)

PRODUCT = GoldSpec(
    table="product",
    landing="raw_product",
    key="ProductID",
    schema=("ProductID string, ProductName string, Category string, Premium double, "
            "CoverageType string, DurationMonths int"),
    rules={
        "Premium": lambda: C.to_double("Premium"),
        "ProductName": lambda: C.title_case("ProductName"),
        "Category": lambda: C.title_case("Category"),
        "CoverageType": lambda: C.title_case("CoverageType"),
        "DurationMonths": lambda: C.to_int("DurationMonths"),
    },
)

DATE_DIM = GoldSpec(
    table="date_dim",
    landing="raw_date",
    key="DateKey",
    schema="DateKey int, FullDate date",
    rules={
        "FullDate": lambda: C.parse_date("FullDate", "dd/MM/yyyy"),
        "DateKey": lambda: C.to_int("DateKey"),
    },
)

POLICY = GoldSpec(
    table="policy",
    landing="raw_policy",
    key="PolicyNo",
    schema=("PolicyNo string, CustomerID string, ProductID string, AgentID string, "
            "StartDate date, EndDate date, Status string"),
    rules={
        "StartDate": lambda: C.parse_date("StartDate", "yyyy-MM-dd"),
        "EndDate": lambda: C.parse_date("EndDate", "dd/MM/yyyy"),
        "Status": lambda: C.policy_status("Status"),
    },
    create="replace",
)

CLAIM = GoldSpec(
    table="claim",
    landing="raw_claim",
    key="ClaimID",
    schema=("ClaimID string, PolicyID string, ClaimDate date, ClaimType string, "
            "Amount double, Status string"),
    rules={
        "ClaimDate": lambda: C.parse_date("ClaimDate", "dd/MM/yyyy"),
        "ClaimType": lambda: C.title_case("ClaimType"),
        "Status": lambda: C.claim_status("Status"),
        "Amount": lambda: C.to_double("ClaimAmount"),
    },
    write_mode="merge",
    keep=("ClaimAmount",),
)

INCIDENT = GoldSpec(
    table="incident",
    landing="raw_incident",
    key="IncidentID",
    schema=("IncidentID string, ClaimID string, IncidentDate date, IncidentType string, "
            "Severity string, Description string"),
    rules={
        "IncidentDate": lambda: C.parse_date("IncidentDate", "yyyy/MM/dd"),
        "IncidentType": lambda: C.title_case("IncidentType"),
        "Severity": lambda: C.upper_case("Severity"),
    },
)

RENEWAL = GoldSpec(
    table="renewal",
    landing="raw_renewal",
    key="RenewalID",
    schema="RenewalID string, PolicyNo string, RenewalDate date, Amount double, PaymentMethod string",
    rules={
        "RenewalDate": lambda: C.parse_date_any("RenewalDate", ("yyyy/MM/dd", "dd/MM/yyyy")),
        "Amount": lambda: C.parse_grouped_number("Amount"),
        "PaymentMethod": lambda: C.title_case("PaymentMethod"),
    },
)

TRANSACTION = GoldSpec(
    table="transaction",
    landing="raw_transaction",
    key="TransactionID",
    schema=("TransactionID string, PolicyNo string, CustomerID string, ProductID string, "
            "TransactionDate date, Amount double, PaymentMethod string, Channel string"),
    rules={
        "TransactionDate": lambda: C.parse_date("TransactionDate", "yyyy/MM/dd"),
        "Amount": lambda: C.parse_currency("Amount"),
        "PaymentMethod": lambda: C.title_case("PaymentMethod"),
        "Channel": lambda: C.title_case("Channel"),
    },
    create="replace",
    write_mode="replace",
    initial_schema=("TransactionID string, PolicyNo string, CustomerID string, ProductID string, "
                    "TransactionDate date, Amount decimal(18,2), PaymentMethod string, "
                    "Channel string"),
)

GOLD_SPECS: dict[str, GoldSpec] = {
    s.table: s
    for s in (CUSTOMER, AGENT, PRODUCT, DATE_DIM, POLICY, CLAIM, INCIDENT, RENEWAL, TRANSACTION)
}


def clean(spec: GoldSpec, df: DataFrame) -> DataFrame:
    """Apply a spec's column rules in one projection, keeping every other column.

    No rule reads another rule's output, so all rewrites go into a single
    ``withColumns``; Catalyst collapses it into the scan's projection.  A rule
    whose column is not in the landing frame adds it (the claim ``Amount`` is
    derived from ``ClaimAmount``, which is kept).
    """
    rules = {name: rule() for name, rule in spec.rules.items()}
    in_place = {k: v for k, v in rules.items() if k in df.columns}
    out = replace_columns(df, in_place)
    for name, expr in rules.items():
        if name not in in_place:
            out = derive_column(out, name, expr)
    return out


def gold_frame(spec: GoldSpec, df: DataFrame) -> DataFrame:
    """The cleaned frame with exactly the gold table's columns, in order."""
    return select_columns(clean(spec, df), spec.output_columns)


def with_loaded_at(spec: GoldSpec, df: DataFrame) -> DataFrame:
    """The cleaned gold columns plus the landing ``LoadedAt``."""
    return select_columns(clean(spec, df), spec.output_columns + ["LoadedAt"])
