"""Format-preserving pseudonyms for personal data, in DataFrame functions only.

Card numbers, phone numbers, social security numbers, IP addresses and dates are
validated and then permuted within their own format by a keyed Feistel network: a
card number becomes another valid card number, a date another date. Equal values
get equal pseudonyms in every document, so links between documents survive, and
different values never collide. Mail addresses and secrets have no such format of
bounded size; a keyed hash stands in for them.
"""

from __future__ import annotations

from calendar import monthrange
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_DAY, _MONTH = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])"
_ISO_DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
# Day first or month first, with the same sign twice.
_WRITTEN_DATE = rf"(?<![\d./-])(?:{'|'.join(f'(?:{_DAY}{x}{_MONTH}|{_MONTH}{x}{_DAY}){x}' for x in ('/', '[.]', '-'))})(?:19|20)\d\d(?!\d|[./-]\d)"
_AMERICAN_PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
# International numbers have 8 to 15 digits.
_WORLD_PHONE = r"(?<![\w+])\+[1-9](?:[ .()/-]{0,2}\d){7,14}(?!\d)"
# French, German and Spanish numbers without a country code.
_NATIONAL_PHONE = (
    r"(?<![\d+.,/-])(?<!\d )(?:0[1-9](?:[ .-]?\d\d){4}|0[1-9]\d{1,3}[ /-](?:\d{5,8}|\d{3,4}[ -]\d{3,5})"
    r"|[6-9]\d\d(?:[ -]\d{3}){2}|[6-9]\d\d(?:[ -]\d\d){3})(?![ .,/-]?\d)"
)
# One pattern for each kind. Those that start with a digit do not start inside a number.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?i:token|secret|passw(?:or)?d|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9+/_-]{16,}+",
    "date": f"{_ISO_DATE}|{_WRITTEN_DATE}",
    "ssn": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "phone": f"{_AMERICAN_PHONE}|{_WORLD_PHONE}|{_NATIONAL_PHONE}",
    "ip": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
}
_ANY = "|".join(PATTERNS.values())
# Every kind has one of these characters; texts without them are left alone at once.
_HINT = r"[0-9@=:]"


def _keyed(key: str, *parts: Column | str) -> Column:
    """Pseudo-random whole number below 2**60 that only the key's holder can compute."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *(p if isinstance(p, Column) else F.lit(p) for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def _permute(key: str, tweak: Column | str, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """Feistel permutation of pairs (a, b) with ``a < lefts`` and ``b < rights``."""

    def turn(pair: Column, k: Column) -> Column:
        a, b, n = pair["a"], pair["b"], k.cast("string")
        return F.struct(
            F.when(k % 2 == 0, F.pmod(a + _keyed(key, tweak, n, b.cast("string")), lefts)).otherwise(a).alias("a"),
            F.when(k % 2 == 1, F.pmod(b + _keyed(key, tweak, n, a.cast("string")), rights)).otherwise(b).alias("b"),
        )

    start = F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), start, turn)


def _power(exponent: Column) -> Column:
    return F.rpad(F.lit("1"), exponent + 1, "0").cast("bigint")


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36), one to one."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    pair = _permute(
        key, F.concat(F.lit(kind), n.cast("string")), F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, n - half), _power(half), _power(n - half)
    )
    return F.concat(F.lpad(pair["a"].cast("string"), half, "0"), F.lpad(pair["b"].cast("string"), n - half, "0"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order."""

    def place(k: Column) -> Column:
        sign = F.substr(value, k, F.lit(1))
        return F.when(sign.rlike(r"\d"), F.substr(digits, F.length(_digits(F.substr(value, F.lit(1), k))), F.lit(1))).otherwise(sign)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), place), "")


def _card(value: Column, key: str) -> Column:
    """A number of the same length with a valid check digit; a number that fails the check is no card and stays."""
    digits = _digits(value)
    body = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))[0]
    return F.when(F.call_function("luhn_check", digits), _in_format(value, F.concat(body, check.cast("string")))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays, and so do the first digits that tell a national number from others."""
    code = r"^\+(?:\d{1,3}(?=[ .(/-])|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
    national = F.when(value.rlike(f"^(?:{_AMERICAN_PHONE})$"), "").otherwise(F.regexp_extract(value, "^(?:0[1-9]|[6-9])", 0))
    country = F.when(value.startswith("+"), F.regexp_extract(value, code, 0)).otherwise(national)
    rest = F.substr(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _in_format(rest, permute_digits(_digits(rest), key, "phone")))


def _ip(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    size = F.lit(1 << 16)
    pair = _permute(key, "ip", parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], size, size)
    return F.concat_ws(".", *(F.floor(half / 256).cast("string") if high else (half % 256).cast("string") for half in (pair["a"], pair["b"]) for high in (1, 0)))


def _moved_day(day: Column, key: str) -> Column:
    """Another day between 1900 and 2099, the same one however the date was written.

    Days up to the 12th move among themselves, and so do later ones: a date can be read with
    its month first only if its day could not be a month, and that must stay so.
    """
    early = _permute(key, "early day", F.year(day) - 1900, (F.month(day) - 1) * 12 + F.dayofmonth(day) - 1, F.lit(200), F.lit(144))
    moved = F.make_date((early["a"] + 1900).cast("int"), (F.floor(early["b"] / 12) + 1).cast("int"), (early["b"] % 12 + 1).cast("int"))
    return F.when(F.dayofmonth(day) <= 12, moved).otherwise(_moved_late_day(day, key))


def _moved_late_day(day: Column, key: str) -> Column:
    """Another day after the 12th. 29 February moves among leap years."""
    days = F.array(*(F.lit(f"{m:02}-{d:02}") for m in range(1, 13) for d in range(13, monthrange(2001, m)[1] + 1)))
    pair = _permute(key, "late day", F.year(day) - 1900, F.array_position(days, F.date_format(day, "MM-dd")) - 1, F.lit(200), F.size(days))
    leap = F.floor((F.year(day) - 1904) / 4)
    leaps = _permute(key, "leap day", F.floor(leap / 7), leap % 7, F.lit(7), F.lit(7))
    moved = F.concat_ws("-", (pair["a"] + 1900).cast("string"), F.get(days, pair["b"].cast("int")))
    moved_leap = F.concat(((leaps["a"] * 7 + leaps["b"]) * 4 + 1904).cast("string"), F.lit("-02-29"))
    return F.when(F.date_format(day, "MM-dd") == "02-29", moved_leap).otherwise(moved).cast("date")


def _ssn(value: Column, key: str) -> Column:
    """Another valid number: areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = (F.substring(value, *place).cast("int") for place in ((1, 3), (5, 2), (8, 4)))
    pair = _permute(key, "ssn", area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999))
    new = pair["a"] + F.when(pair["a"] >= 665, 2).otherwise(1), F.floor(pair["b"] / 9999) + 1, pair["b"] % 9999 + 1
    return F.concat_ws("-", *(F.lpad(part.cast("string"), n, "0") for part, n in zip(new, (3, 2, 4), strict=True)))


def _joined(sign: Column, first: Column, second: Column, third: Column) -> Column:
    return F.concat(first, sign, second, sign, third)


def _date(value: Column, key: str) -> Column:
    """A date in the same order and with the same signs. A day that does not exist is no date and stays."""
    parts = F.split(value, "[./-]")
    sign = F.regexp_extract(value, "[./-]", 0)
    padded = value.rlike(r"^\d\d\D\d\d\D")
    day_first = F.try_to_date(F.concat_ws("-", parts[2], parts[1], parts[0]), "yyyy-M-d")
    month_first = F.try_to_date(F.concat_ws("-", parts[2], parts[0], parts[1]), "yyyy-M-d")

    def written(day: Column, *order: str) -> Column:
        return _joined(sign, *(F.when(padded, F.date_format(day, x * 2)).otherwise(F.date_format(day, x)) for x in order), F.date_format(day, "yyyy"))

    moved = F.when(value.rlike(r"^\d{4}"), F.date_format(_moved_day(F.try_to_date(value, "yyyy-MM-dd"), key), "yyyy-MM-dd"))
    moved = moved.when(day_first.isNotNull(), written(_moved_day(day_first, key), "d", "M"))
    return F.coalesce(moved.when(month_first.isNotNull(), written(_moved_day(month_first, key), "M", "d")), value)


def _hashed(value: Column, key: str, kind: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), value), 256)


def _secret(value: Column, key: str) -> Column:
    """The name before the secret stays; the secret becomes hexadecimal digits, as many as before up to 64."""
    secret = F.regexp_extract(value, r"[A-Za-z0-9+/_-]+$", 0)
    name = F.substr(value, F.lit(1), F.length(value) - F.length(secret))
    return F.concat(name, F.substr(_hashed(secret, key, "secret"), F.lit(1), F.length(secret)))


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one value that matches one of :data:`PATTERNS`."""
    whole = {kind: F.concat(F.lit("^(?:"), F.lit(p), F.lit(")$")) for kind, p in PATTERNS.items()}
    choices = [
        ("email", F.concat(F.substring(_hashed(F.lower(value), key, "email"), 1, 16), F.lit("@mail.invalid"))),
        ("secret", _secret(value, key)),
        ("date", _date(value, key)),
        ("ssn", _ssn(value, key)),
        ("ip", _ip(value, key)),
        ("card", _card(value, key)),
        ("phone", _phone(value, key)),
    ]
    return reduce(lambda rest, c: F.when(F.regexp(value, whole[c[0]]), c[1]).otherwise(rest), reversed(choices), value)


def pseudonymise(text: Column, key: str) -> Column:
    """A text with all personal data replaced, and nothing else changed. Null stays null."""
    between = F.split(text, _ANY, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)), lambda v: pseudonym(v, key))
    joined = F.array_join(F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(text.rlike(_HINT), joined).otherwise(text)


def pseudonymise_column(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with personal data in one text column replaced.

    Null and empty texts, repeated rows and all other columns stay as they are.
    """
    return docs.withColumn(text_col, pseudonymise(F.col(text_col), key))
