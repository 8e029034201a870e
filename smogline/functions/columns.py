"""Column expressions: city names, rounding, local time and text parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text between a station's city and its district, e.g. "Ankara - Sincan".
CITY_DELIMITER = " - "

# The zone the fact table's wall-clock times are written in.
DEFAULT_ZONE = "Europe/Istanbul"

_MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def city_of(location_name: Column | str = "location_name") -> Column:
    """The city of a station: its name up to the first ``' - '``.

    A name without the delimiter is its own city; a bare hyphen does not
    split. Nothing is trimmed or case-folded, and a NULL name is a NULL city.
    (This is ``split_part(name, ' - ', 1)``; ``substring_index`` finds the
    first delimiter without splitting the whole name into an array.)
    """
    return F.substring_index(_col(location_name), CITY_DELIMITER, 1)


def round_half_away(x: Column | str, scale: int = 2) -> Column:
    """Round as ``ROUND(x::numeric, scale)`` does in PostgreSQL.

    The double is first rendered with 15 significant digits, then rounded
    half away from zero as a decimal, so 2.6749999999999994 gives 2.68 where
    a plain binary ``round`` gives 2.67. ``try_cast`` turns the text of NULL,
    NaN and out-of-range values into NULL.
    """
    as_decimal = F.format_string("%.14e", _col(x)).try_cast("decimal(38,18)")
    return F.round(as_decimal, scale).cast("double")


def mean_nonzero(value: Column | str = "value") -> Column:
    """Mean that leaves zeros out (``AVG(NULLIF(value, 0))``); NULL if all are zero."""
    v = _col(value)
    return F.avg(F.nullif(v, F.lit(0.0)))


def _readable(text: Column, value: Column, what: str) -> Column:
    """``value``, or an error that names the text when it could not be read."""
    unread = text.isNotNull() & value.isNull()
    return F.when(unread, F.raise_error(F.concat(F.lit(f"unreadable {what}: "), text))).otherwise(value)


def parse_id(text: Column | str) -> Column:
    """An id written as text: empty means NULL, ``'12.0'`` means 12, and other text is an error."""
    t = F.nullif(_col(text), F.lit(""))
    return _readable(t, t.try_cast("decimal(38,9)").cast("bigint"), "id")


def parse_number(text: Column | str) -> Column:
    """A number written as text: empty text and NaN mean NULL, and unreadable text is an error."""
    t = F.nullif(_col(text), F.lit(""))
    v = _readable(t, t.try_cast("double"), "number")
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


# A time of day followed by a zone: "Z" or an offset such as "+03:00", perhaps after a blank.
_ZONED_TIME = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)? ?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"
# A date, perhaps with a time of day, without a zone.
_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$"


def utc_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text as an instant; text without an offset is UTC.

    Text without a zone is read as a wall-clock time and then marked as UTC,
    so the session time zone never decides what it means. A date alone is
    its midnight.
    """
    t = _col(text)
    local = F.when(t.rlike(_LOCAL_TIME), t.try_cast("timestamp_ntz").cast("string"))
    zoned = F.regexp_replace(t, r" (?=(Z|z|[+-][0-9:]+)$)", "")
    explicit = F.when(t.rlike(_ZONED_TIME), zoned).otherwise(F.concat(local, F.lit("Z")))
    # Forms that the parser doesn't know: a decimal comma, a small z, and no seconds before a zone.
    full = F.regexp_replace(F.translate(explicit, ",z", ".Z"), r"([T ][0-9]{2}:[0-9]{2})(?=[Z+-])", "$1:00")
    return F.coalesce(F.try_to_timestamp(explicit), F.try_to_timestamp(full))


def utc_text_to_local(
    text: Column | str, zone: str = DEFAULT_ZONE, fail_on_unparseable: bool = True
) -> Column:
    """UTC ISO-8601 text to wall-clock time in ``zone``, truncated to the second.

    The zone's historical rules apply (Istanbul was UTC+2 in winter until
    2016). The result is a ``TIMESTAMP_NTZ`` and does not depend on the
    session time zone. Unparseable text raises an error unless
    ``fail_on_unparseable`` is false, in which case it gives NULL.
    """
    t = _col(text)
    instant = utc_instant(t)
    micros = F.unix_micros(instant)
    whole_seconds = micros - F.pmod(micros, F.lit(_MICROS_PER_SECOND))
    utc_wall = F.timestamp_add(
        "MICROSECOND", whole_seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    if not fail_on_unparseable:
        return local
    bad = t.isNotNull() & instant.isNull()
    return F.when(
        bad, F.raise_error(F.concat(F.lit("unparseable date_utc: "), t))
    ).otherwise(local)
