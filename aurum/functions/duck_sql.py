"""The cleaning rules written as portable SQL text (DuckDB dialect).

These fragments state the gold rules a second time, independently of Spark's
expression library, so reference queries in SQL can check the Spark jobs
result for result.  Each function returns a SQL expression for a column.
"""

from __future__ import annotations

WS = r"[ \t\n\x0B\f\r]"

FORMATS = {
    "dd/MM/yyyy": (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y"),
    "yyyy/MM/dd": (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"),
    "yyyy-MM-dd": (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
}


def title(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(trim({x}, ' '), ' '), "
            f"lambda w: concat(upper(w[1]), lower(w[2:]))), ' ')")


def upper_trim(x: str) -> str:
    return f"upper(trim({x}, ' '))"


def date(x: str, fmt: str) -> str:
    pattern, strp = FORMATS[fmt]
    return (f"(CASE WHEN regexp_full_match({x}, '{pattern}') "
            f"THEN CAST(try_strptime({x}, '{strp}') AS DATE) END)")


def date_any(x: str, fmts: tuple[str, ...]) -> str:
    return "coalesce(" + ", ".join(date(x, f) for f in fmts) + ")"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def number(x: str) -> str:
    pattern = WS + r"*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?" + WS + "*"
    return (f"(CASE WHEN regexp_full_match({x}, '{pattern}') "
            f"THEN TRY_CAST({_strip(x)} AS DOUBLE) END)")


def integer(x: str) -> str:
    pattern = WS + r"*[+-]?\d*\.?\d*" + WS + "*"
    return (f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN TRY_CAST(trunc("
            f"TRY_CAST({_strip(x)} AS DECIMAL(38,18))) AS INTEGER) END)")


def grouped_number(x: str) -> str:
    return number(f"replace({x}, ',', '')")


def currency(x: str) -> str:
    return number(f"regexp_replace({x}, '[₦,]', '', 'g')")


def email(x: str) -> str:
    pattern = (r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
               r"(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$")
    return f"(CASE WHEN regexp_matches({x}, '{pattern}') THEN {x} END)"


def fold(x: str, labels: tuple[tuple[str, str], ...], default: str, how: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in labels)
    return f"(CASE {how}({x}) {cases} ELSE '{default}' END)"


def claim_status(x: str) -> str:
    return fold(x, (("approved", "Approved"), ("pending", "Pending")), "Rejected", "lower")


def policy_status(x: str) -> str:
    return fold(x, (("active", "Active"), ("pending", "Pending")), "Inactive", "lower")


def gender(x: str) -> str:
    return fold(x, (("MALE", "Male"), ("FEMALE", "Female")), "Unknown", "upper")


def utc_date(x: str) -> str:
    return f"CAST(timezone('UTC', {x}) AS DATE)"


def money_sum(x: str) -> str:
    return f"CAST(sum(TRY_CAST({x} AS DECIMAL(38,6))) AS DOUBLE)"


# Cleaned select lists of the nine gold loads, as "expression AS name".
GOLD_SELECT = {
    "customer": ("CustomerID", f"{title('FullName')} AS FullName", f"{gender('Gender')} AS Gender",
                 f"{date('DOB', 'dd/MM/yyyy')} AS DOB", f"{title('City')} AS City",
                 f"{title('Country')} AS Country", f"{email('Email')} AS Email", "Phone",
                 f"{date('JoinDate', 'dd/MM/yyyy')} AS JoinDate"),
    "agent": ("AgentID", f"{title('AgentName')} AS AgentName", f"{title('Region')} AS Region",
              f"{date('HireDate', 'dd/MM/yyyy')} AS HireDate",
              f"{number('PerformanceRating')} AS PerformanceRating"),
    "product": ("ProductID", f"{title('ProductName')} AS ProductName",
                f"{title('Category')} AS Category", f"{number('Premium')} AS Premium",
                f"{title('CoverageType')} AS CoverageType",
                f"{integer('DurationMonths')} AS DurationMonths"),
    "date_dim": (f"{integer('DateKey')} AS DateKey", f"{date('FullDate', 'dd/MM/yyyy')} AS FullDate"),
    "policy": ("PolicyNo", "CustomerID", "ProductID", "AgentID",
               f"{date('StartDate', 'yyyy-MM-dd')} AS StartDate",
               f"{date('EndDate', 'dd/MM/yyyy')} AS EndDate",
               f"{policy_status('Status')} AS Status"),
    "claim": ("ClaimID", "PolicyID", f"{date('ClaimDate', 'dd/MM/yyyy')} AS ClaimDate",
              f"{title('ClaimType')} AS ClaimType", f"{number('ClaimAmount')} AS Amount",
              f"{claim_status('Status')} AS Status", "ClaimAmount"),
    "incident": ("IncidentID", "ClaimID", f"{date('IncidentDate', 'yyyy/MM/dd')} AS IncidentDate",
                 f"{title('IncidentType')} AS IncidentType",
                 f"{upper_trim('Severity')} AS Severity", "Description"),
    "renewal": ("RenewalID", "PolicyNo",
                f"{date_any('RenewalDate', ('yyyy/MM/dd', 'dd/MM/yyyy'))} AS RenewalDate",
                f"{grouped_number('Amount')} AS Amount",
                f"{title('PaymentMethod')} AS PaymentMethod"),
    "transaction": ("TransactionID", "PolicyNo", "CustomerID", "ProductID",
                    f"{date('TransactionDate', 'yyyy/MM/dd')} AS TransactionDate",
                    f"{currency('Amount')} AS Amount",
                    f"{title('PaymentMethod')} AS PaymentMethod", f"{title('Channel')} AS Channel"),
}

GOLD_KEYS = {"customer": "CustomerID", "agent": "AgentID", "product": "ProductID",
             "policy": "PolicyNo", "claim": "ClaimID", "incident": "IncidentID",
             "renewal": "RenewalID", "transaction": "TransactionID"}


def gold(table: str, landing: str | None = None) -> str:
    """A SELECT of one landing table cleaned by its gold rules (every row)."""
    return f"SELECT {', '.join(GOLD_SELECT[table])} FROM {landing or 'raw_' + table}"


def current(table: str) -> str:
    """A SELECT of the current version of each record, cleaned, with LoadedAt."""
    key = GOLD_KEYS[table]
    return (f"SELECT {', '.join(GOLD_SELECT[table])}, LoadedAt FROM raw_{table} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY LoadedAt DESC) = 1")
