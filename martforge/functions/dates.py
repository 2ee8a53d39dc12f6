"""The lenient date rule used by every staging job.

After trimming blanks at both ends, a text is a date when it reads
``Y-M-D`` with a four-digit year and a one- or two-digit month and day naming
a real calendar day, optionally followed by a blank or ``T`` and anything.
``YYYY`` and ``YYYY-MM`` alone name the first day. Anything else is null,
never an error. The shape check keeps Spark's wider cast grammar (signed or
five-digit years) out; the cast itself rejects impossible days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes after trimming: YYYY, YYYY-M[M], YYYY-M[M]-D[D] with an optional ' ...' or 'T...' tail.
DATE_TEXT_PATTERN = r"(?s)^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: Column | str) -> Column:
    """Parse text by the date rule; unparsable text and null give null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_TEXT_PATTERN), t.try_cast("date"))


def is_bad_date_text(c: Column | str) -> Column:
    """True for non-null text that the date rule cannot parse (empty text included)."""
    c = _col(c)
    return c.isNotNull() & parse_date_text(c).isNull()


def parse_date_strict(c: Column | str) -> Column:
    """Parse text by the date rule and raise on non-null text that fails it."""
    c = _col(c)
    parsed = parse_date_text(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparsable date text: '"), c, F.lit("'"))).cast("date"),
    ).otherwise(parsed)


def date_rule_sql(column: str) -> str:
    """The date rule as a DuckDB SQL expression, for reference statements."""
    t = f"trim({column})"
    month = f"CAST(coalesce(nullif(regexp_extract({t}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1') AS INTEGER)"
    day = f"CAST(coalesce(nullif(regexp_extract({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1') AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({t}, '(?s)[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)?') "
        f"THEN try(make_date(CAST(substr({t}, 1, 4) AS INTEGER), {month}, {day})) END"
    )
