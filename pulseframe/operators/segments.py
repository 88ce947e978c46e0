"""Patient windows and per-lead segments, the unit of heart-rate work.

A window is a tumbling interval [k*w, (k+1)*w) of sample time per patient.
A segment is one lead of one window as an array ordered by time (ties by
id). Arrays are bounded by the window: at most ``w * fs`` samples. Building
them needs one shuffle on (signame, window); everything after that runs
row-local with array functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.timecols import bucket_start

WINDOW_SECONDS = 60
MIN_SAMPLES = 4
LEADS = ("ecg1", "ecg2", "ecg3")
GATE_THRESHOLD = 0.2
MASK_EPSILON = 0.05


def with_window(samples: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    return samples.withColumn("window_start", bucket_start("time", seconds))


def group_samples(samples: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """One row per patient and window: bounds, count and the time-sorted samples."""
    rows = F.struct("time", *LEADS)
    grouped = with_window(samples, seconds).groupBy("signame", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(rows)).alias("samples"))
    return grouped.select("signame", "window_start",
                          F.timestamp_micros(F.unix_micros("window_start") + F.lit(seconds * 1_000_000)).alias("window_end"),
                          "n", "samples")


def window_completeness(samples: DataFrame, rates: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Samples per patient-window against fs * window length (null without fs)."""
    counts = with_window(samples, seconds).groupBy("signame", "window_start").agg(F.count(F.lit(1)).alias("samples"))
    joined = counts.join(rates.select("signame", "fs"), "signame", "left")
    expected = F.col("fs") * F.lit(float(seconds))
    return joined.select("signame", "window_start", "samples", expected.alias("expected"),
                         (F.col("samples") / expected).alias("completeness"))


def lead_segments(samples: DataFrame, seconds: int = WINDOW_SECONDS, min_samples: int = MIN_SAMPLES,
                  leads=LEADS, clock: str = "time", times: bool = False) -> DataFrame:
    """One row per (signame, window_start, lead) with ``n`` and the lead's ``signal``.

    Windows are cut on ``clock`` (sample time by default, or arrival time);
    values are always ordered by sample time, ties by id. Windows with fewer
    than ``min_samples`` rows give no segment. With ``times``, the sample times
    come along as an array of that name.
    """
    rows = F.struct("time", "id", *leads) if "id" in samples.columns else F.struct("time", *leads)
    windowed = samples.withColumn("window_start", bucket_start(clock, seconds))
    grouped = (windowed.groupBy("signame", "window_start")
               .agg(F.count(F.lit(1)).cast("int").alias("n"), F.sort_array(F.collect_list(rows)).alias("_pf_rows"))
               .where(F.col("n") >= min_samples))
    per_lead = F.array(*[F.struct(F.lit(i).alias("lead"),
                                  F.col("_pf_rows").getField(c).alias("signal"),
                                  *[F.col("_pf_rows").getField("time").alias("times")] * times)
                         for i, c in enumerate(leads, start=1)])
    return grouped.select("signame", "window_start", "n", F.inline(per_lead)).select(
        "signame", "window_start", "lead", "n", "signal", *["times"] * times)


def segment_maxima(samples: DataFrame, seconds: int = WINDOW_SECONDS, min_samples: int = MIN_SAMPLES,
                   leads=LEADS) -> DataFrame:
    """(signame, window_start, lead, max_value) of every segment, by aggregation only.

    Needs no arrays: partial maxima are combined before the shuffle.
    """
    stats = (with_window(samples, seconds).groupBy("signame", "window_start")
             .agg(F.count(F.lit(1)).alias("_pf_n"), *[F.max(c).alias(c) for c in leads])
             .where(F.col("_pf_n") >= min_samples))
    per_lead = F.array(*[F.struct(F.lit(i).alias("lead"), F.col(c).alias("max_value"))
                         for i, c in enumerate(leads, start=1)])
    return stats.select("signame", "window_start", F.inline(per_lead))


def amplitude_gate(maxima: DataFrame, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """Mark a segment unreadable when its signed maximum is below the threshold."""
    return maxima.withColumn("gated", F.col("max_value") < F.lit(threshold))


def gated_share(gates: DataFrame) -> DataFrame:
    """Per patient and lead: segments, gated segments and their share."""
    return (gates.groupBy("signame", "lead")
            .agg(F.count(F.lit(1)).alias("segments"), F.sum(F.col("gated").cast("long")).alias("gated"))
            .withColumn("share", F.col("gated") / F.col("segments")))


def mask_low_amplitude(segments: DataFrame, eps: float = MASK_EPSILON, mode: str = "zero",
                       col: str = "signal", out: str = "masked") -> DataFrame:
    """Zero (``mode="zero"``) or delete (``mode="drop"``) values with |v| <= eps.

    Zeroing keeps the segment's length and clock; deleting shortens it, which
    shortens beat intervals measured in positions.
    """
    big = lambda v: F.abs(v) > F.lit(eps)
    if mode == "zero":
        masked = F.transform(col, lambda v: F.when(big(v), v).otherwise(F.lit(0.0)))
    elif mode == "drop":
        masked = F.filter(col, big)
    else:
        raise ValueError(f"unknown mask mode: {mode}")
    return segments.withColumn(out, masked).withColumn("kept", F.size(F.filter(col, big)).cast("int"))
