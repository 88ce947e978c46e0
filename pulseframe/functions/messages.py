"""Validation and parsing of sample messages ``signame,time,ecg1,ecg2,ecg3``.

A message is valid when it has exactly five comma-separated fields, a
patient name of 1 to 50 characters (kept as is), a wire time
``yyyy-MM-dd HH:mm:ss[.ffffff]±HH:MM`` and three finite numeric leads (plain
or exponent notation, surrounding white space ignored). The first failing
rule gives the reject reason, in the order of ``REJECT_REASONS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_FIELDS = 5
MAX_SIGNAME_CHARS = 50
LEAD_COLUMNS = ("ecg1", "ecg2", "ecg3")

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("null", "field_count", "key", "time", "lead")

# Wire time: date, space, time, optional six-digit fraction, UTC offset.
WIRE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{6})?[+-]\d{2}:\d{2}$"
# A plain or exponent-notation decimal number (no nan, no infinity).
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
EDGE_SPACE_PATTERN = r"^\s+|\s+$"
MAX_DOUBLE = 1.7976931348623157e308


SPACE_CHARS = " \t\r\n\f\u000b"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space, carriage returns included."""
    return F.btrim(c, F.lit(SPACE_CHARS))


def finite_number(text: Column) -> Column:
    """The text as a double when it is a finite plain or exponent number, else null."""
    value = text.try_cast("double")
    ok = text.rlike(NUMBER_PATTERN) & (F.abs(value) <= F.lit(MAX_DOUBLE))
    return F.when(ok, value)


def wire_time(text: Column) -> Column:
    """Parse a wire time with its UTC offset into an instant, else null."""
    return F.when(text.rlike(WIRE_TIME_PATTERN), text.try_cast("timestamp"))


def with_message_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add parsed signame, time, ecg1..3 (null when invalid) and ``reason``.

    Parsing runs in stages (split, field texts, typed fields, reason) so
    every field is split, matched and cast once per message.
    """
    v = F.col(value)
    parts = df.withColumn("_pf_parts", F.split(v, ",", -1))
    texts = parts.withColumns({
        "_pf_n": F.size("_pf_parts"),
        "_pf_key": F.get(F.col("_pf_parts"), 0),
        "_pf_t": F.get(F.col("_pf_parts"), 1),
        **{f"_pf_l{i}": strip_space(F.get(F.col("_pf_parts"), i + 1)) for i in (1, 2, 3)},
    })
    typed = texts.withColumns({
        "_pf_time": wire_time(F.col("_pf_t")),
        **{f"_pf_v{i}": finite_number(F.col(f"_pf_l{i}")) for i in (1, 2, 3)},
        "_pf_keylen": F.length("_pf_key"),
    })
    reason = (
        F.when(v.isNull(), F.lit("null"))
        .when(F.col("_pf_n") != MESSAGE_FIELDS, F.lit("field_count"))
        .when((F.col("_pf_keylen") < 1) | (F.col("_pf_keylen") > MAX_SIGNAME_CHARS), F.lit("key"))
        .when(F.col("_pf_time").isNull(), F.lit("time"))
        .when(F.col("_pf_v1").isNull() | F.col("_pf_v2").isNull() | F.col("_pf_v3").isNull(), F.lit("lead"))
    )
    with_reason = typed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    out = with_reason.withColumns({
        "signame": F.when(valid, F.col("_pf_key")),
        "time": F.when(valid, F.col("_pf_time")),
        **{name: F.when(valid, F.col(f"_pf_v{i}")) for i, name in enumerate(LEAD_COLUMNS, start=1)},
    })
    temps = ["_pf_parts", "_pf_n", "_pf_key", "_pf_t", "_pf_l1", "_pf_l2", "_pf_l3",
             "_pf_time", "_pf_v1", "_pf_v2", "_pf_v3", "_pf_keylen"]
    return out.drop(*temps).select(*[c for c in df.columns if c not in ("signame", "time", *LEAD_COLUMNS, "reason")],
                                   "signame", "time", *LEAD_COLUMNS, "reason")
