"""Cleaning of loose text, numbers and dates, and number formatting, as Column expressions.

All functions take and return :class:`pyspark.sql.Column` and use only built-in functions, so
they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters (tabs, newlines, no-break and other space separators; not
# zero-width characters), in code point order.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
               "\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_WS_RUN = r"(?U)\s+"

# A decimal number as a general-purpose float parser reads it: optional sign, digits, optional
# fraction and exponent. Digits may be parted by single underscores; those are checked and removed
# first. Neither pattern repeats a group, so a text of any length is matched in constant stack.
FLOAT_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?$"
_STRAY_UNDERSCORE = r"(?:^|[^0-9])_|_(?:[^0-9]|$)"
# Non-finite spellings a float parser accepts, lower-cased.
_NAN_WORDS = ["nan", "+nan", "-nan"]
_INF_WORDS = ["inf", "+inf", "infinity", "+infinity"]
_NEG_INF_WORDS = ["-inf", "-infinity"]

# Accepted date-added layouts, in the order they are tried: full month name, abbreviated month
# name, ISO date, US date. A guard regex per layout keeps the parser from accepting extra digits.
DATE_LAYOUTS = [
    (r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$", "MMMM d, yyyy"),
    (r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$", "MMM d, yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null (no regular expression:
    a character-set trim)."""
    return F.btrim(_c(c), F.lit(WHITE_SPACE))


def clean_text(c) -> Column:
    """Trimmed text, with blank turned into null."""
    return F.nullif(strip_ws(c), F.lit(""))


def collapse_ws(c) -> Column:
    """Every white-space run becomes one space, then trimmed; null gives ''."""
    return F.coalesce(strip_ws(F.regexp_replace(_c(c), _WS_RUN, " ")), F.lit(""))


def clean_float(c) -> Column:
    """Loose numeric text to double; null for anything that is not a plain decimal number.

    Accepts an optional sign, digits with single underscores, fraction, exponent, and
    nan / inf / infinity in any case. Rejects hex, type suffixes and blanks.
    """
    s = strip_ws(c)
    low = F.lower(s)
    digits = F.replace(s, F.lit("_"), F.lit(""))
    return (F.when(digits.rlike(FLOAT_PATTERN) & ~s.rlike(_STRAY_UNDERSCORE), digits.try_cast("double"))
            .when(low.isin(*_NAN_WORDS), F.lit(float("nan")))
            .when(low.isin(*_INF_WORDS), F.lit(float("inf")))
            .when(low.isin(*_NEG_INF_WORDS), F.lit(float("-inf"))))


def date_is_blank(c) -> Column:
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def clean_date(c) -> Column:
    """Parse date text in the accepted layouts; the first layout giving a real date wins."""
    s = F.regexp_replace(strip_ws(c), _WS_RUN, " ")
    tries = [F.when(s.rlike(guard), F.try_to_date(s, fmt)) for guard, fmt in DATE_LAYOUTS]
    return F.coalesce(*tries)


def round_half_up(x: Column, scale: int) -> Column:
    """Round a DECIMAL half away from zero and return a double."""
    return F.round(x, scale).cast("double")


def round_mean(avg: Column, scale: int = 3) -> Column:
    """A double mean taken to 15 significant digits, then rounded half away from zero.

    NaN and infinities pass through, null stays null. Printing to 15 significant digits first
    makes results independent of the summation order of the partial aggregates.
    """
    text15 = F.format_string("%.15g", avg)
    rounded = F.round(text15.try_cast("decimal(38,18)"), scale).cast("double")
    return (F.when(avg.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(avg) | (F.abs(avg) == float("inf")), avg)
            .when(F.abs(avg) >= 1e15, text15.try_cast("double"))
            .otherwise(rounded))


def percent(num: Column, den: Column, scale: int = 2) -> Column:
    """100 * num / den in exact decimal arithmetic, rounded half away from zero; null if den is 0."""
    q = F.lit(100).cast("decimal(3,0)") * num.cast("decimal(20,0)") / F.nullif(den, F.lit(0)).cast("decimal(20,0)")
    return round_half_up(q, scale)


def format_pct(x: Column) -> Column:
    """Display a percentage: null gives '0.00%', numbers two decimals plus '%', NaN 'nan%'."""
    return (F.when(x.isNull(), F.lit("0.00%"))
            .when(F.isnan(x), F.lit("nan%"))
            .when(x == float("inf"), F.lit("inf%"))
            .when(x == float("-inf"), F.lit("-inf%"))
            .otherwise(F.format_string("%.2f%%", x)))


def format_pct_text(t: Column) -> Column:
    """Display rule for a percentage given as text: kept when it ends in '%', numeric text
    printed with two decimals, other text gets '%' appended, null gives '0.00%'."""
    num = clean_float(t)
    return (F.when(t.isNull(), F.lit("0.00%"))
            .when(t.endswith("%"), t)
            .when(num.isNotNull(), format_pct(num))
            .otherwise(F.concat(t, F.lit("%"))))


def py_number_sql(x: str) -> str:
    """SQL printing a double the way Python prints a float (3.9, 50.0, 1e+16, nan); null gives
    'None'.

    Spark prints the same shortest digits but switches to exponent notation at other magnitudes
    (1.0E7 where Python prints 10000000.0), so the digits are re-placed around the point.
    """
    plain = f"CAST({x} AS STRING)"
    pat = "'^(-?)([0-9])[.]([0-9]+)E(-?[0-9]+)$'"
    sign, lead, frac = (f"regexp_extract({plain}, {pat}, {i})" for i in (1, 2, 3))
    e = f"CAST(regexp_extract({plain}, {pat}, 4) AS INT)"
    digits = f"concat({lead}, CASE WHEN {frac} = '0' THEN '' ELSE {frac} END)"
    n = f"length({digits})"
    int_part = f"CASE WHEN {n} <= {e} + 1 THEN rpad({digits}, {e} + 1, '0') ELSE substring({digits}, 1, {e} + 1) END"
    frac_part = f"CASE WHEN {n} > {e} + 1 THEN substring({digits}, {e} + 2) ELSE '0' END"
    positional = f"concat({sign}, {int_part}, '.', {frac_part})"
    small = f"concat({sign}, '0.', repeat('0', -{e} - 1), {digits})"
    mant = f"concat({lead}, CASE WHEN {frac} = '0' THEN '' ELSE concat('.', {frac}) END)"
    sci = (f"concat({sign}, {mant}, 'e', CASE WHEN {e} < 0 THEN '-' ELSE '+' END, "
           f"lpad(CAST(abs({e}) AS STRING), 2, '0'))")
    return (f"CASE WHEN {x} IS NULL THEN 'None' WHEN isnan({x}) THEN 'nan' "
            f"WHEN {x} = double('inf') THEN 'inf' WHEN {x} = double('-inf') THEN '-inf' "
            f"WHEN NOT contains({plain}, 'E') THEN {plain} "
            f"WHEN abs({x}) >= 1e16 OR abs({x}) < 1e-4 THEN {sci} "
            f"WHEN {e} >= 0 THEN {positional} ELSE {small} END")


def py_number_text(column: str) -> Column:
    """Column printing the double column ``column`` as Python prints a float (see
    :func:`py_number_sql`)."""
    return F.expr(py_number_sql(f"`{column}`"))
