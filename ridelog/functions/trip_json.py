"""Column expressions that decode and clean JSON trip payloads.

Every function here returns a ``Column`` built from Spark SQL built-ins, so the
whole decode runs inside whole-stage code generation on the executors.

A payload is parsed exactly once with ``from_json`` into a struct whose six
trip fields are ``VARIANT``. The variant keeps the JSON type of each value, so
the validity rules (text start time, integer trip id, no nested objects in the
other fields) are checked on the parsed value instead of re-parsing the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six payload fields a trip message carries, in payload order.
TRIP_FIELDS = (
    "trip_id",
    "start_time",
    "end_time",
    "tripduration",
    "from_station_name",
    "to_station_name",
)

# Fields that must be scalar (text, number, boolean or null) but are otherwise free.
SCALAR_FIELDS = ("end_time", "tripduration", "from_station_name", "to_station_name")

CORRUPT_COLUMN = "_corrupt_record"

TRIP_JSON_SCHEMA = ", ".join(f"{name} VARIANT" for name in TRIP_FIELDS) + f", {CORRUPT_COLUMN} STRING"

# Standard JSON only: double quotes, no NaN/Infinity tokens, no comments, no
# leading zeros, no unquoted names or control characters. Text after the first
# object is ignored by the parser, which is what trip consumers expect.
TRIP_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# Reasons a message is not a valid trip, in the order they are tested.
REJECT_REASONS = ("empty", "bad_json", "bad_start_time", "bad_trip_id", "bad_field")

# Numeric text accepted for a quoted trip id: sign, digits, fraction, exponent.
_NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_trip_json(text: Column, more_fields: tuple[str, ...] = ()) -> Column:
    """Parse payload text into a struct of six VARIANT fields, further ones if named, and the corrupt-record text."""
    schema = ", ".join([*(f"{name} VARIANT" for name in more_fields), TRIP_JSON_SCHEMA])
    return F.from_json(text, schema, TRIP_JSON_OPTIONS)


def json_kind(value: Column) -> Column:
    """JSON type of a parsed field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>.

    Null when the field was absent from the payload.
    """
    return F.schema_of_variant(value)


def is_nested(value: Column) -> Column:
    """True when a parsed field holds a JSON object or array."""
    kind = json_kind(value)
    return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))


def variant_text(value: Column) -> Column:
    """A scalar field as text: strings as is, numbers as decimal text, JSON null as SQL null."""
    return value.cast("string")


def written_text(text: Column, value: Column, name: str) -> Column:
    """A scalar field as text, with a number as the payload spells it: ``1.50`` stays ``1.50``.

    The parsed value keeps no trailing zeros or exponents. Its spelling is looked up in the
    payload behind the field's last name and taken when it stands for the same number.
    """
    spelled = F.regexp_extract(text, rf'(?s).*"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    kind = json_kind(value)
    fractional = kind.startswith("DECIMAL") | (kind == "DOUBLE")
    same = spelled.try_cast("double") == variant_text(value).try_cast("double")
    return F.when(fractional & same, spelled).otherwise(variant_text(value))


def text_or_number(text: Column, value: Column, name: str) -> Column:
    """A field that holds text or a number, as text; null for anything else."""
    kind = json_kind(value)
    other = kind.isin("BOOLEAN", "VOID") | is_nested(value)
    return F.when(~other, written_text(text, value, name))


def trip_id_value(value: Column) -> Column:
    """Integer trip id of a parsed field, or null when absent, null, empty or not acceptable."""
    kind = json_kind(value)
    text = variant_text(value)
    numeric_kind = ~kind.isin("STRING", "BOOLEAN", "VOID") & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")
    numeric_text = (kind == "STRING") & text.rlike(_NUMERIC_TEXT)
    return F.when(numeric_kind | numeric_text, _integer_part(text))


def _integer_part(text: Column) -> Column:
    """Integer part of a decimal text when it fits a signed 64-bit integer, else null."""
    return text.try_cast("decimal(38,18)").try_cast("bigint")


def trip_id_acceptable(value: Column) -> Column:
    """True when the trip id is absent, null, empty text, or an integer-valued number or numeric text."""
    kind = json_kind(value)
    return (
        value.isNull()
        | (kind == "VOID")
        | ((kind == "STRING") & (variant_text(value) == ""))
        | trip_id_value(value).isNotNull()
    )


def start_time_acceptable(value: Column) -> Column:
    """True when the start time is JSON text of at least 10 characters."""
    return F.coalesce((json_kind(value) == "STRING") & (F.char_length(variant_text(value)) >= 10), F.lit(False))


def is_blank(text: Column) -> Column:
    """True for a null payload or one that is empty or only white space."""
    return text.isNull() | text.rlike(r"(?U)^\s*$")


def reject_reason(text: Column, parsed: Column) -> Column:
    """First reason the payload is not a valid trip, or null for a valid trip.

    ``text`` is the payload as a string and ``parsed`` the struct from :func:`parse_trip_json`.
    """
    nested_field = F.lit(False)
    for name in SCALAR_FIELDS:
        nested_field = nested_field | is_nested(parsed[name])
    return (
        F.when(is_blank(text), F.lit("empty"))
        .when(parsed.isNull() | parsed[CORRUPT_COLUMN].isNotNull(), F.lit("bad_json"))
        .when(~start_time_acceptable(parsed["start_time"]), F.lit("bad_start_time"))
        .when(~trip_id_acceptable(parsed["trip_id"]), F.lit("bad_trip_id"))
        .when(nested_field, F.lit("bad_field"))
    )


# Spellings that Spark's cast accepts as special doubles but a strict decimal
# reader does not. Only these exact forms are allowed: NaN, Infinity, +Infinity, -Infinity.
_SPECIAL_DOUBLE = r"(?i)^[+-]?(inf|infinity|nan)$"
_ALLOWED_SPECIAL = ("NaN", "Infinity", "+Infinity", "-Infinity")


def parse_duration(text: Column) -> Column:
    """Trip duration in seconds from its text, or null when it is not a number.

    Every comma is removed first, so ``1,234.0`` is 1234.0 and ``1,5`` is 15.0. The
    rest must be a decimal number with optional surrounding white space, sign,
    fraction, exponent and a trailing d/D/f/F, or a hexadecimal float; exactly
    ``NaN`` and optionally signed ``Infinity`` give the special values. Other
    spellings such as ``nan``, ``inf``, ``704s`` or ``n/a`` give null.
    """
    plain = F.regexp_replace(text, ",", "")
    trimmed = F.regexp_replace(plain, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    loose_special = trimmed.rlike(_SPECIAL_DOUBLE) & ~trimmed.isin(*_ALLOWED_SPECIAL)
    return F.when(~loose_special, plain.try_cast("double"))


def trip_day(start_time: Column) -> Column:
    """The first 10 characters of the start time, never parsed, so odd formats make their own days."""
    return F.when(F.char_length(start_time) >= 10, F.substring(start_time, 1, 10))


def station_name(name: Column) -> Column:
    """A station name as given, with a missing name replaced by the text ``null``."""
    return F.coalesce(name, F.lit("null"))


def is_calendar_date(day: Column) -> Column:
    """True when a trip day is a real calendar date written yyyy-MM-dd."""
    parsed = F.try_to_date(day, "yyyy-MM-dd")
    return F.coalesce(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & parsed.isNotNull(), F.lit(False))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def strip_line_ends(line: Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return from an exported line."""
    without_bom = F.when(line.startswith("\ufeff"), F.substring(line, 2, 1 << 30)).otherwise(line)
    return F.when(
        without_bom.endswith("\r"), without_bom.substr(F.lit(1), F.char_length(without_bom) - 1)
    ).otherwise(without_bom)
