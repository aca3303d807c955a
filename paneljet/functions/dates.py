"""Month names, Monday-based week dates and month starts, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, case-sensitive, in calendar order (Jan = 1).
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")



def _month_map() -> Column:
    return F.create_map(*[x for i, name in enumerate(MONTH_ABBREVIATIONS, 1) for x in (F.lit(name), F.lit(i))])


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_number(col: Column | str, allow_numeric: bool = False) -> Column:
    """Month text to 1..12; anything else (including padding or other case) is null.

    With ``allow_numeric`` a whole number 1..12 written as text is accepted too,
    as in hand-kept event lists.
    """
    text = _c(col)
    named = F.try_element_at(_month_map(), text)
    if not allow_numeric:
        return named.cast("int")
    digits = F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))
    number = F.when((digits >= 1) & (digits <= 12), digits)
    return F.coalesce(named.cast("int"), number)


def is_valid_month_text(col: Column | str) -> Column:
    """True when the text is exactly one of the twelve abbreviations."""
    return _c(col).isin(*MONTH_ABBREVIATIONS)


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of (year, month); null when either part is null."""
    return F.make_date(_c(year), _c(month), F.lit(1))


def week_monday(year: Column | str, week: Column | str) -> Column:
    """Monday of a Monday-based (``%W``) week of ``year``.

    Week 0 is the Monday on or before 1 January; week w in 1..53 is the first
    Monday on or after 1 January plus 7(w - 1) days. Null, negative and larger
    week numbers give null. Week 53 can fall in the next year.
    """
    y, w = _c(year), _c(week)
    jan1 = F.make_date(y, F.lit(1), F.lit(1))
    first_monday = F.next_day(F.date_sub(jan1, 1), "MON")
    week0 = F.date_sub(F.next_day(jan1, "MON"), 7)
    return (
        F.when(w == 0, week0)
        .when((w >= 1) & (w <= 53), F.date_add(first_monday, (w - 1) * 7))
    )


def month_end_exclusive(year: Column | str, month: Column | str) -> Column:
    """Midnight of the first day after the month ends, as a timestamp without zone."""
    return F.add_months(month_start(year, month), 1).cast("timestamp_ntz")


# --- the same rules as DuckDB SQL, for exact cross-checks of the Spark plans ---


def month_number_sql(col: str) -> str:
    """SQL CASE mapping the exact abbreviations to 1..12 (else null)."""
    whens = " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(MONTH_ABBREVIATIONS, 1))
    return f"(CASE {col} {whens} END)"


VALID_MONTH_SQL = "(" + ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS) + ")"


def week_monday_sql(year: str, week: str) -> str:
    """SQL of :func:`week_monday` with ISO weekday arithmetic."""
    jan1 = f"make_date({year}, 1, 1)"
    return (
        f"(CASE WHEN {week} = 0 THEN {jan1} - CAST(isodow({jan1}) - 1 AS INTEGER) "
        f"WHEN {week} BETWEEN 1 AND 53 THEN {jan1} + CAST((8 - isodow({jan1})) % 7 + 7 * ({week} - 1) AS INTEGER) END)"
    )
