"""Replace personal data by pseudonyms of the same format.

Card and bank account numbers, phone numbers, IPv4 addresses and dates are permuted by
a Feistel network under a secret key: the same value gives the same pseudonym in
every document, different values give different ones, and the format stays, down
to the check digits.  E-mail addresses get a keyed name.  Only what is
valid in its format is touched: a long number that fails the check digit, such as
an order number, and an impossible date stay as they are.  The work is done by DataFrame functions alone.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 4
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9]|\.[0-9])"
PHONE = "(?:" + "|".join([
    r"(?<![0-9])\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}",  # +1 (415) 555-2671
    r"(?<![0-9])\+[0-9]{2,3}[ .-][0-9]{1,3}(?:[ .-][0-9]{2}){3,4}",  # +33 1 23 45 67 89
    r"(?<![0-9+])\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}",  # (415) 555-2671
    r"(?<![0-9.+-])[2-9][0-9]{2}(?:-[0-9]{3}-|\.[0-9]{3}\.)[0-9]{4}"]) + r")(?![0-9]|[.-][0-9])"  # 415-555-2671
ACCOUNT = r"(?<![\p{L}0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z]{4})?(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?(?![\p{L}0-9])"
NUMBER = r"(?<![0-9])(?:3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5}|[2-6][0-9]{3}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|[2-6][0-9]{12,18})(?![0-9])"
DATE = r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|(?<![.])[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9]|\.[0-9])"
ANY = "|".join([EMAIL, ADDRESS, PHONE, ACCOUNT, NUMBER, DATE])


def _keyed(key: str, *parts: Column) -> Column:
    """A number below 2**60 that only the key's holder can foresee."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), *(x.cast("string") for x in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, lefts: Column, rights: Column, key: str) -> Column:
    """A keyed permutation of all pairs (left < lefts, right < rights), as a struct (l, r)."""
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def step(acc: Column, i: Column) -> Column:
        moved = F.struct(F.pmod(acc["l"] + F.pmod(_keyed(key, i, lefts, acc["r"]), lefts), lefts).alias("l"), acc["r"].alias("r"))
        return F.transform(F.array(moved), lambda x: F.struct(
            x["l"].alias("l"), F.pmod(x["r"] + F.pmod(_keyed(key, i, F.lit("r"), rights, x["l"]), rights), rights).alias("r")))[0]
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def permuted_digits(digits: Column, key: str) -> Column:
    """A string of 2 to 30 digits, permuted among all strings of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    tens = lambda n: F.pow(F.lit(10.0), n).cast("long")
    pair = permuted(F.left(digits, half), F.right(digits, rest), tens(half), tens(rest), key)
    return _with(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), rest, "0")))


def _checksum(digits: Column) -> Column:
    """The sum of the check-digit rule over the digits before the check digit."""
    def worth(x: Column, i: Column) -> Column:
        twice = F.when(i % 2 == 0, x.cast("int") * 2).otherwise(x.cast("int"))
        return F.when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, x: a + x)


def _same_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` in turn."""
    place = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i), "[^0-9]", ""))
    char = lambda i: F.substring(value, i, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.when(
        char(i).between("0", "9"), F.substring(digits, place(i), F.lit(1))).otherwise(char(i))), "")


def _number(value: Column, key: str) -> Column:
    """Another card number of the same network (first digit), with a check digit that fits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body, check = F.left(digits, F.length(digits) - 1), F.right(digits, F.lit(1)).cast("int")
    inner = permuted_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key)
    new = _with(F.concat(F.left(digits, F.lit(1)), inner), lambda b: F.concat(
        b, F.pmod(check + _checksum(body) - _checksum(b), F.lit(10)).cast("string")))
    return _with(new, lambda d: _same_format(value, d))


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _with(permuted_digits(F.regexp_replace(rest, "[^0-9]", ""), key), lambda d: _same_format(rest, d)))


def _address(value: Column, key: str) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("long")
    pair = permuted(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key)
    return _with(pair, lambda p: F.concat_ws(".", *(x.cast("long").cast("string") for x in (
        F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256))))


def _remainder(account: Column) -> Column:
    """A bank account number (country, check digits, account) modulo 97, which is 1 if the check digits fit."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.left(plain, F.lit(4)))

    def add(total: Column, x: Column) -> Column:
        return F.when(x.between("0", "9"), (total * 10 + x.try_cast("int")) % 97).otherwise((total * 100 + F.ascii(x) - 55) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), add)


def _account(value: Column, key: str) -> Column:
    """Another account in the same country and bank code letters, with check digits that fit."""
    country, rest = F.left(value, F.lit(2)), F.substring(value, F.lit(5), F.length(value))
    new = _with(permuted_digits(F.regexp_replace(rest, "[^0-9]", ""), key), lambda d: _same_format(rest, d))
    return _with(new, lambda x: F.concat(
        country, F.lpad((98 - _remainder(F.concat(country, F.lit("00"), x))).cast("string"), 2, "0"), x))


NOTATIONS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy")


def _day(value: Column) -> Column:
    """The day that a text names, null if there is none; days come before months unless that is impossible."""
    return F.coalesce(*(F.try_to_timestamp(value, F.lit(x)) for x in NOTATIONS)).cast("date")


def _date(value: Column, key: str) -> Column:
    """Another day of the same hundred years (75 * 487 days, counted from 1900), in the same notation."""
    n = F.datediff(_day(value), F.lit("1900-01-01").cast("date"))
    within = F.pmod(n, F.lit(36525))
    pair = permuted(F.floor(within / 487), within % 487, F.lit(75), F.lit(487), key)
    new = _with(pair, lambda p: F.date_add(F.lit("1900-01-01").cast("date"), (n - within + p["l"] * 487 + p["r"]).cast("int")))
    return _with(new, lambda d: F.coalesce(*(
        F.when(F.try_to_timestamp(value, F.lit(x)).isNotNull(), F.date_format(d, x)) for x in NOTATIONS)))


def is_valid(value: Column) -> Column:
    """Whether a value that ``ANY`` matches is real in its format: the check digit fits, the day exists."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    checked = (_checksum(F.left(digits, F.length(digits) - 1)) + F.right(digits, F.lit(1)).cast("int")) % 10 == 0
    return (F.when(value.rlike(f"^(?:{NUMBER})$"), checked)
            .when(value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]+$"), _remainder(value) == 1)
            .when(value.rlike(f"^(?:{DATE})$"), _day(value).isNotNull()).otherwise(True))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``ANY`` matches; the value itself if it is not valid."""
    return (F.when(~is_valid(value), value)
            .when(value.contains("@"), F.concat(F.lit("user"), _keyed(key, F.lower(value)).cast("string"), F.lit("@example.com")))
            .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
            .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key))
            .when(value.rlike("^[A-Z]"), _account(value, key))
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, key)).otherwise(_number(value, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``.

    Other columns pass through, save one of that name.  A null text stays null with
    nothing replaced.
    """
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    between = F.split(text, ANY, -1)
    merged = F.array_join(F.zip_with(between, F.transform(found, lambda x: pseudonym(x, key)),
                                     lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    some = text.rlike("[0-9@]")
    return docs.drop("n_replaced").withColumns({
        "text": F.when(some, merged).otherwise(text),
        "n_replaced": F.when(some, F.size(F.filter(found, is_valid))).otherwise(0)})


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All ``documents`` with pseudonyms for personal data.

    Without a ``key`` a random one is drawn: equal values stay linked in this result, but not with other runs.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, key or secrets.token_hex(32))
