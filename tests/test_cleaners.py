"""Golden values of the column cleaners, with ANSI mode on and off."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aurum.functions import cleaners as C

GOLDEN = [
    (C.title_case, "  mARY-jane o'NEIL ", "Mary-jane O'neil"),
    (C.title_case, "port  harcourt", "Port  Harcourt"),
    (C.title_case, "POS", "Pos"),
    (C.title_case, "3RD party", "3rd Party"),
    (C.title_case, "\tLagos", "\tlagos"),
    (C.title_case, "élodie ỌLÁ", "Élodie Ọlá"),
    (C.title_case, "   ", ""),
    (C.title_case, None, None),
    (C.upper_case, " high ", "HIGH"),
    (C.claim_status, "APPROVED", "Approved"),
    (C.claim_status, "pending", "Pending"),
    (C.claim_status, " approved", "Rejected"),
    (C.claim_status, None, "Rejected"),
    (C.policy_status, "aCTIVE", "Active"),
    (C.policy_status, "PENDING", "Pending"),
    (C.policy_status, "lapsed", "Inactive"),
    (C.policy_status, None, "Inactive"),
    (C.gender, "male", "Male"),
    (C.gender, "FEMALE", "Female"),
    (C.gender, "F", "Unknown"),
    (C.gender, None, "Unknown"),
    (C.valid_email, "A.b+c@Example.com", "A.b+c@Example.com"),
    (C.valid_email, "a..b@-..co", "a..b@-..co"),
    (C.valid_email, " a@example.com", None),
    (C.valid_email, "a@example", None),
    (C.valid_email, "é@example.com", None),
    (C.valid_email, "a@example.com\n", "a@example.com\n"),
    (lambda c: C.parse_date(c, "dd/MM/yyyy"), "05/03/2021", "2021-03-05"),
    (lambda c: C.parse_date(c, "dd/MM/yyyy"), "29/02/2020", "2020-02-29"),
    (lambda c: C.parse_date(c, "dd/MM/yyyy"), "31/02/2021", None),
    (lambda c: C.parse_date(c, "dd/MM/yyyy"), "5/3/2021", None),
    (lambda c: C.parse_date(c, "dd/MM/yyyy"), "05/03/21", None),
    (lambda c: C.parse_date(c, "dd/MM/yyyy"), " 05/03/2021", None),
    (lambda c: C.parse_date(c, "dd/MM/yyyy"), "05/03/2021 10:00", None),
    (lambda c: C.parse_date(c, "dd/MM/yyyy"), "2021-03-05", None),
    (lambda c: C.parse_date(c, "yyyy/MM/dd"), "2021/03/05", "2021-03-05"),
    (lambda c: C.parse_date(c, "yyyy/MM/dd"), "05/03/2021", None),
    (lambda c: C.parse_date(c, "yyyy-MM-dd"), "2021-03-05", "2021-03-05"),
    (lambda c: C.parse_date(c, "yyyy-MM-dd"), "2021-3-5", None),
    (lambda c: C.parse_date_any(c, ("yyyy/MM/dd", "dd/MM/yyyy")), "2021/03/05", "2021-03-05"),
    (lambda c: C.parse_date_any(c, ("yyyy/MM/dd", "dd/MM/yyyy")), "05/03/2021", "2021-03-05"),
    (lambda c: C.parse_date_any(c, ("yyyy/MM/dd", "dd/MM/yyyy")), "2021-03-05", None),
    (C.to_double, " 4.5 ", "4.5"),
    (C.to_double, "1e3", "1000.0"),
    (C.to_double, "1,200.50", None),
    (C.to_double, "N/A", None),
    (C.to_double, "5d", None),
    (C.to_double, "1_000", None),
    (C.to_int, " 12 ", "12"),
    (C.to_int, "12.0", "12"),
    (C.to_int, "12.7", "12"),
    (C.to_int, "-12.7", "-12"),
    (C.to_int, ".5", "0"),
    (C.to_int, "1e2", None),
    (C.to_int, "12 months", None),
    (C.to_int, "2147483647", "2147483647"),
    (C.to_int, "2147483648", None),
    (C.to_string, "0801 234", "0801 234"),
    (C.parse_grouped_number, "1,200.50", "1200.5"),
    (C.parse_grouped_number, "1.200,50", "1.2005"),
    (C.parse_grouped_number, "₦1,200.50", None),
    (C.parse_currency, "₦1,200.50", "1200.5"),
    (C.parse_currency, "-₦1,200.50", "-1200.5"),
    (C.parse_currency, " ₦ 1,200.00", "1200.0"),
    (C.parse_currency, "$1,200.50", None),
    (C.parse_currency, "₦", None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_golden_values(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(i, g[1]) for i, g in enumerate(GOLDEN)], "i int, x string")
        exprs = [F.when(F.col("i") == i, fn(F.col("x")).cast("string")) for i, (fn, _, _)
                 in enumerate(GOLDEN)]
        out = dict(df.select("i", F.coalesce(*exprs).alias("y")).collect())
        for i, (_, given_value, expected) in enumerate(GOLDEN):
            assert out[i] == expected, (given_value, out[i], expected)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=20))
def test_cleaners_never_raise(spark, values):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        df = spark.createDataFrame([(v,) for v in values], "x string")
        df.select(C.to_double("x"), C.to_int("x"), C.parse_currency("x"),
                  C.parse_grouped_number("x"), C.parse_date("x", "dd/MM/yyyy"),
                  C.title_case("x"), C.valid_email("x")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
