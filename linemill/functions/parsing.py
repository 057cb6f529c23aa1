"""Record parsers for the tab-separated inputs: traffic logs, traffic summaries
and order lines.

Each parser turns a raw ``line`` column into a struct of typed fields plus a
``valid`` flag.  Validation is explicit (one anchored regular expression over
the whole line), so the result never depends on the session's ANSI setting and
a bad line is set aside instead of failing the job.  Fields are read with
``try_`` functions and no per-field guards, so Spark evaluates the split of a
line once for all of its fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.columns import as_column
from linemill.functions.text import drop_final_cr, split_fields

# A count of bytes: 1 to 18 ASCII digits, optionally padded with spaces.
PADDED_DIGITS = r" *[0-9]{1,18} *"
# An unpadded decimal id of 1 to 18 ASCII digits.
PLAIN_DIGITS = r"[0-9]{1,18}"
# A decimal number with optional sign, fraction and exponent.
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_FIELD = r"[^\t]*"

# Whole-line patterns over a line whose trailing tabs are removed.  Each one
# accepts exactly the lines whose tab-separated fields pass the field rules
# below, so validity costs one regular expression and the fields are split
# only for the lines that are kept.  Further fields are allowed without being
# matched, as a repeated group would take stack for each of them.
#
# Traffic log: 7 fields (host present) or 8 (two empty fields in its place);
# the third- and second-to-last fields are byte counts.
TRAFFIC_LOG_LINE = (
    rf"\A{_FIELD}\t{_FIELD}\t{_FIELD}\t{_FIELD}\t(?:{_FIELD}\t)?"
    rf"{PADDED_DIGITS}\t{PADDED_DIGITS}\t{_FIELD}\z"
)
# Traffic summary: at least 3 fields, the second and third byte counts.
TRAFFIC_SUMMARY_LINE = rf"\A{_FIELD}\t{PADDED_DIGITS}\t{PADDED_DIGITS}(?:\t|\z)"
# Order line: at least 3 fields, an id, any product, a price padded with spaces.
ORDER_LINE = rf"\A{PLAIN_DIGITS}\t{_FIELD}\t *{DECIMAL_NUMBER} *(?:\t|\z)"
STORED_TOTAL = rf"\A{PLAIN_DIGITS}\z"


def _matches(col: Column, pattern: str) -> Column:
    return F.coalesce(col.rlike(pattern), F.lit(False))


def _as_long(col: Column) -> Column:
    return F.trim(col).try_cast("long")


def _without_trailing_tabs(col: Column) -> Column:
    return F.rtrim(col, F.lit("\t"))


def traffic_log_record(line: Column | str) -> Column:
    """Parse one raw traffic log line.

    One final CR is dropped, the line is split on tabs and trailing empty fields
    are dropped.  The line is valid when it has 7 or 8 fields and the third- and
    second-to-last are byte counts (1 to 18 digits, optionally space padded).
    The phone is the second field verbatim; upload and download are read from
    the end because the host may be missing.  Field values of invalid lines are
    unspecified (null or partial).

    Returns ``struct<valid boolean, phone string, host string, up_flow long,
    down_flow long, status string>``; host (empty if missing) and status, the last
    field, are as written.
    """
    cleaned = drop_final_cr(as_column(line))
    fields = split_fields(cleaned, "\t")
    return F.struct(
        _matches(_without_trailing_tabs(cleaned), TRAFFIC_LOG_LINE).alias("valid"),
        F.try_element_at(fields, F.lit(2)).alias("phone"),
        F.try_element_at(fields, F.lit(4)).alias("host"),
        _as_long(F.try_element_at(fields, F.lit(-3))).alias("up_flow"),
        _as_long(F.try_element_at(fields, F.lit(-2))).alias("down_flow"),
        F.try_element_at(fields, F.lit(-1)).alias("status"),
    )


def traffic_summary_record(line: Column | str) -> Column:
    """Parse one line of an exported traffic summary (``phone, up, down, total``).

    Valid lines have at least three fields whose second and third are byte
    counts.  The total is recomputed from upload and download; the stored fourth
    field is returned separately as ``stored_total`` (null unless it is 1 to 18
    digits once spaces are trimmed).  Headers and blank lines are invalid.

    Returns ``struct<valid, phone, up_flow, down_flow, total_flow, stored_total>``.
    """
    cleaned = drop_final_cr(as_column(line))
    fields = split_fields(cleaned, "\t")
    up = _as_long(F.try_element_at(fields, F.lit(2)))
    down = _as_long(F.try_element_at(fields, F.lit(3)))
    stored_raw = F.trim(F.try_element_at(fields, F.lit(4)))
    return F.struct(
        _matches(_without_trailing_tabs(cleaned), TRAFFIC_SUMMARY_LINE).alias("valid"),
        F.try_element_at(fields, F.lit(1)).alias("phone"),
        up.alias("up_flow"),
        down.alias("down_flow"),
        (up + down).alias("total_flow"),
        F.when(_matches(stored_raw, STORED_TOTAL), stored_raw.try_cast("long")).alias("stored_total"),
    )


def order_line_record(line: Column | str) -> Column:
    """Parse one tab-separated order line ``order_id, product_id, price``.

    Valid lines have at least three fields; the first is a decimal id of 1 to 18
    digits (leading zeros ignored, may exceed 32 bits) and the third, trimmed of
    spaces, is a decimal number with optional sign, fraction and exponent.

    Returns ``struct<valid, order_id long, product_id string, price double>``.
    """
    c = as_column(line)
    fields = split_fields(c, "\t")
    return F.struct(
        _matches(_without_trailing_tabs(c), ORDER_LINE).alias("valid"),
        F.try_element_at(fields, F.lit(1)).try_cast("long").alias("order_id"),
        F.try_element_at(fields, F.lit(2)).alias("product_id"),
        F.trim(F.try_element_at(fields, F.lit(3))).try_cast("double").alias("price"),
    )


def log_hour_from_path(path: Column | str) -> Column:
    """The UTC hour named by a landing path's ``dt=YYYY-MM-DD/hr=HH`` parts."""
    p = as_column(path)
    pattern = r"dt=([0-9]{4})-([0-9]{2})-([0-9]{2})/hr=([0-9]{2})"
    parts = [F.regexp_extract(p, pattern, i) for i in range(1, 5)]
    ok = p.rlike(pattern)
    return F.when(
        ok,
        F.try_make_timestamp(
            parts[0].cast("int"),
            parts[1].cast("int"),
            parts[2].cast("int"),
            parts[3].cast("int"),
            F.lit(0),
            F.lit(0),
            timezone=F.lit("UTC"),
        ),
    )
