"""Heart-rate expressions over the per-lead rate columns.

A lead rate of ``-1`` means the lead gave no reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_READING = -1.0
RATE_COLUMNS = ("hr1", "hr2", "hr3")


def average_hr(leads=RATE_COLUMNS, missing: str = "zero") -> Column:
    """Average of the lead rates, truncated toward zero to an integer.

    ``missing="zero"`` counts a failed lead as 0 and still divides by the
    number of leads, as the monitoring page does: (45, -1, 45) gives 30.
    ``missing="skip"`` averages only valid leads and is null when none is.
    """
    cols = [F.col(c) for c in leads]
    if missing == "zero":
        total = sum((F.when(c == NO_READING, F.lit(0.0)).otherwise(c) for c in cols), F.lit(0.0))
        mean = total / F.lit(float(len(cols)))
    elif missing == "skip":
        total = sum((F.when(c == NO_READING, F.lit(0.0)).otherwise(c) for c in cols), F.lit(0.0))
        valid = sum((F.when(c == NO_READING, F.lit(0)).otherwise(F.lit(1)) for c in cols), F.lit(0))
        mean = F.when(valid > 0, total / valid)
    else:
        raise ValueError(f"unknown missing-lead rule: {missing}")
    return mean.cast("int")


def valid_rates(leads=RATE_COLUMNS) -> Column:
    """Array of the lead rates that are finite numbers other than -1."""
    return F.filter(F.array(*leads), lambda r: r.isNotNull() & ~F.isnan(r) & (F.abs(r) < float("inf")) & (r != NO_READING))


def failed(c: str) -> Column:
    return F.col(c) == NO_READING
