"""Band-pass filtering and QRS detection of lead segments, and the full
heart-rate chain.

The two signal kernels are NumPy code run through Arrow-batched pandas UDFs
over ``array<double>`` segments; everything around them (gate, mask, peak
refinement, template bounds, rates, smoothing, mean, pivot to leads) is
built-in array functions, so only the two kernels leave the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.functions import dsp
from pulseframe.operators import beats as bt
from pulseframe.operators.segments import GATE_THRESHOLD, MASK_EPSILON

DOUBLES = T.ArrayType(T.DoubleType())
LONGS = T.ArrayType(T.LongType())

# Most bytes of segments that go to Python at once. A segment may have 60,000
# values, and a worker holds several copies of what it gets.
BATCH_BYTES = "4m"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(segments: DataFrame) -> DataFrame:
    """Let the session send segments to Python a few at a time, so a worker's memory does not grow with the table.

    This sets the session's ``maxBytesPerBatch`` unless it has been set already.
    """
    conf = segments.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return segments


@F.pandas_udf(DOUBLES)
def _bandpass_udf(signal: pd.Series, fs: pd.Series) -> pd.Series:
    return pd.Series([dsp.bandpass(np.asarray(x, dtype=float), f) if x is not None else None
                      for x, f in zip(signal, fs)])


@F.pandas_udf(LONGS)
def _hamilton_udf(signal: pd.Series, fs: pd.Series) -> pd.Series:
    return pd.Series([dsp.hamilton_peaks(np.asarray(x, dtype=float), f) if x is not None else None
                      for x, f in zip(signal, fs)])


def bandpass(signal: str | Column, fs: str | Column) -> Column:
    """Zero-phase 3-45 Hz band-pass of a segment."""
    return _bandpass_udf(F.col(signal) if isinstance(signal, str) else signal,
                         F.col(fs) if isinstance(fs, str) else fs)


def detect_r_peaks(signal: str | Column, fs: str | Column) -> Column:
    """R-peak positions of a filtered segment (Hamilton's detector), as array<int>."""
    peaks = _hamilton_udf(F.col(signal) if isinstance(signal, str) else signal,
                          F.col(fs) if isinstance(fs, str) else fs)
    return F.transform(peaks, lambda p: p.cast("int"))


def _masked(filtered: Column, mode: str, eps: float = MASK_EPSILON) -> Column:
    big = lambda v: F.abs(v) > F.lit(eps)
    if mode == "zero":
        return F.transform(filtered, lambda v: F.when(big(v), v).otherwise(F.lit(0.0)))
    if mode == "drop":
        return F.filter(filtered, big)
    raise ValueError(f"unknown mask mode: {mode}")


def with_lead_rate(df: DataFrame, signal: str, out: str, fs: str = "fs", mask: str = "zero") -> DataFrame:
    """Add ``out``, the mean heart rate of the lead segment in ``signal``.

    gate on the raw signed maximum -> band-pass -> mask |v| <= 0.05 ->
    detect -> refine within 50 ms -> keep beats with a full 0.2/0.4 s
    template -> per-beat rates within 40-200 bpm -> three-beat smoothing ->
    mean; -1 when gated or without usable beats. Each step is its own
    projection so every intermediate array is computed once.
    """
    t = f"_pf_{out}"
    steps = (in_small_batches(df).withColumn(f"{t}_clean", _masked(bandpass(signal, fs), mask))
             .withColumn(f"{t}_peaks", detect_r_peaks(f"{t}_clean", fs))
             .withColumn(f"{t}_peaks", bt.refine_peaks(f"{t}_peaks", f"{t}_clean", fs))
             .withColumn(f"{t}_peaks", F.transform(bt.beat_templates(f"{t}_peaks", f"{t}_clean", fs),
                                                   lambda e: e["idx"].cast("int")))
             .withColumn(f"{t}_rates", bt.beat_rates(f"{t}_peaks", fs))
             .withColumn(f"{t}_rates", bt.smooth_rates(f"{t}_rates")))
    gated = (F.array_max(signal) < F.lit(GATE_THRESHOLD)) | F.col(fs).isNull() | (F.size(signal) < 4)
    rate = F.when(gated, F.lit(bt.NO_RATE)).otherwise(bt.mean_rate(f"{t}_rates", signal))
    return steps.withColumn(out, rate).drop(f"{t}_clean", f"{t}_peaks", f"{t}_rates")


def segment_rates(segments: DataFrame, mask: str = "zero") -> DataFrame:
    """Add ``mean_hr`` to every lead segment (``signal`` with the patient's ``fs``)."""
    return with_lead_rate(segments, "signal", "mean_hr", "fs", mask)


def heart_rates(segments: DataFrame, seconds: int = 60, mask: str = "zero", leads: int = 3) -> DataFrame:
    """One rate row per patient-window: hr1..hrN and the sample count against fs * window.

    ``segments`` are lead segments joined with each patient's ``fs``. The
    per-lead rates are pivoted back with a grouping on the keys the segments
    were built on, so it adds no exchange. ``time`` is the window end, the
    instant the rates describe.
    """
    rated = segment_rates(segments, mask)
    per_lead = [F.max(F.when(F.col("lead") == i, F.col("mean_hr"))).alias(f"hr{i}") for i in range(1, leads + 1)]
    rows = rated.groupBy("signame", "window_start").agg(F.first("fs").alias("fs"), F.first("n").alias("n"), *per_lead)
    return rows.select(
        "signame", "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(seconds * 1_000_000)).alias("time"),
        "fs", F.col("n").cast("long").alias("n"), (F.col("fs") * F.lit(float(seconds))).alias("expected"),
        *[F.coalesce(F.col(f"hr{i}"), F.lit(bt.NO_RATE)).alias(f"hr{i}") for i in range(1, leads + 1)])


__all__ = ["bandpass", "detect_r_peaks", "with_lead_rate", "segment_rates", "heart_rates"]
