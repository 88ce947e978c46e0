"""Monitoring reads over the sample store and the heart-rate table.

These are the queries behind the live view: the trailing waveform, the
latest rate per patient, the rate history, and simple activity summaries.
Per-patient results are computed with aggregations (partial aggregation
before the shuffle) and joins rather than windows over whole patients, so a
patient holding a large share of the rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.rates import RATE_COLUMNS, average_hr, failed, valid_rates
from pulseframe.functions.timecols import MICROS_PER_SECOND, bucket_index, bucket_start, micros, seconds_between
from pulseframe.operators.joins import broadcast_groups, broadcast_if_small
from pulseframe.operators.ordering import consecutive_pairs, with_position

SAMPLE_COLUMNS = ("id", "batchnum", "signame", "time", "ecg1", "ecg2", "ecg3")
RATE_TABLE_COLUMNS = ("id", "batchnum", "time", "signame", "hr1", "hr2", "hr3")


def latest_samples(samples: DataFrame, seconds: float = 10, scope: str = "global") -> DataFrame:
    """Rows with time strictly after (latest time - interval).

    ``scope="global"`` measures back from the newest sample of any patient,
    so a patient whose clock lags drops out; ``scope="patient"`` measures
    from each patient's own newest sample.
    """
    width = int(round(seconds * MICROS_PER_SECOND))
    if scope == "global":
        newest = samples.select(F.max(micros("time"))).scalar()
        return samples.where(F.col("time") > F.timestamp_micros(newest - F.lit(width)))
    if scope == "patient":
        newest = samples.groupBy("signame").agg(F.max(micros("time")).alias("_pf_newest"))
        return (samples.join(newest, "signame")
                .where(micros("time") > F.col("_pf_newest") - F.lit(width))
                .drop("_pf_newest")
                .select(*samples.columns))
    raise ValueError(f"unknown scope: {scope}")


def patient_series(samples: DataFrame, signames, leads=("ecg1", "ecg2", "ecg3")) -> DataFrame:
    """Long form (signame, time, lead, value) for the chosen patients and leads."""
    signames = list(signames)
    leads = list(leads)
    chosen = samples.where(F.col("signame").isin(signames) if signames else F.lit(False))
    if not leads:
        return chosen.select("signame", "time", F.lit(None).cast("string").alias("lead"),
                             F.lit(None).cast("double").alias("value")).where(F.lit(False))
    return chosen.unpivot(["signame", "time"], leads, "lead", "value")


def with_average_hr(rates: DataFrame, missing: str = "zero", name: str = "avg_hr") -> DataFrame:
    return rates.withColumn(name, average_hr(RATE_COLUMNS, missing))


def latest_batch_hr(rates: DataFrame) -> DataFrame:
    """Readings of each patient's highest batch number, retried copies once.

    The batch counter restarts with the job, so these need not be the latest
    readings in time.
    """
    top = rates.groupBy("signame").agg(F.max("batchnum").alias("_pf_top"))
    return (rates.join(broadcast_groups(top), "signame")
            .where(F.col("batchnum") == F.col("_pf_top"))
            .select("batchnum", "signame", "time", "hr1", "hr2", "hr3")
            .distinct())


def latest_hr(rates: DataFrame) -> DataFrame:
    """Average rate of each patient's latest reading by time (then batchnum, id)."""
    order = F.struct("time", "batchnum", "id")
    return (with_average_hr(rates)
            .groupBy("signame")
            .agg(F.max_by(F.struct("time", "batchnum", "avg_hr"), order).alias("_pf_last"))
            .select("signame", "_pf_last.time", "_pf_last.batchnum", "_pf_last.avg_hr"))


def active_patients(samples: DataFrame) -> DataFrame:
    """Distinct patients with sample count and first and last sample time."""
    return samples.groupBy("signame").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"))


def sample_counts(samples: DataFrame, seconds: float = 10) -> DataFrame:
    """Samples per patient in the trailing interval (global scope)."""
    return active_patients(latest_samples(samples, seconds))


def monitor_snapshot(samples: DataFrame, rates: DataFrame, seconds: float = 10) -> DataFrame:
    """Recent sample counts of each active patient with their latest average rate.

    A patient with samples but no rate yet keeps its row with a null rate.
    """
    recent = sample_counts(samples, seconds)
    current = latest_hr(rates).select("signame", "avg_hr")
    return recent.join(current, "signame", "left")


def hr_history(rates: DataFrame) -> DataFrame:
    """Every reading as (signame, seq, time, avg_hr), numbered per patient in time order."""
    ordered = with_position(with_average_hr(rates), ["time", "batchnum", "id"], ["signame"], "seq")
    return ordered.select("signame", "seq", "time", "avg_hr")


def hr_history_nested(rates: DataFrame) -> DataFrame:
    """One row per patient: the count and the time-ordered (time, avg_hr) list."""
    entries = F.struct("time", "batchnum", "id", "avg_hr")
    grouped = (with_average_hr(rates).groupBy("signame")
               .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(entries)).alias("_pf_all")))
    return grouped.select(
        "signame", "n",
        F.transform("_pf_all", lambda e: F.struct(e["time"].alias("time"), e["avg_hr"].alias("avg_hr"))).alias("series"))


def dedupe_hr_readings(rates: DataFrame) -> DataFrame:
    """Drop retried inserts: rows equal except for id keep the smallest id."""
    keys = [c for c in RATE_TABLE_COLUMNS if c != "id"]
    return rates.groupBy(*keys).agg(F.min("id").alias("id")).select(*RATE_TABLE_COLUMNS)


def lead_failure_rates(rates: DataFrame) -> DataFrame:
    """Share of readings in which each lead failed (-1), per patient."""
    shares = [F.avg(F.when(failed(c), 1.0).otherwise(0.0)).alias(f"fail{i}")
              for i, c in enumerate(RATE_COLUMNS, start=1)]
    return rates.groupBy("signame").agg(F.count(F.lit(1)).alias("readings"), *shares)


def rate_plausibility(rates: DataFrame) -> DataFrame:
    """Per patient, the share of valid lead rates above twice the median of them all.

    A patient without a valid rate has counts of 0 and a null median and share.
    """
    each = rates.select("signame", F.explode_outer(valid_rates()).alias("rate"))
    medians = each.groupBy(F.col("signame").alias("_pf_signame")).agg(F.median("rate").alias("median_hr"))
    both = each.join(broadcast_if_small(medians), F.col("signame").eqNullSafe(F.col("_pf_signame")))
    counts = both.groupBy("signame").agg(F.count("rate").alias("rates"), F.first("median_hr").alias("median_hr"),
                                         F.count_if(F.col("rate") > 2 * F.col("median_hr")).alias("implausible"))
    return counts.withColumn("share", F.when(F.col("rates") > 0, F.col("implausible") / F.col("rates")))


def cohort_heart_rates(rates: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Mean, smallest and largest mean rate of the patients of each diagnosis; every patient weighs the same.

    Patients without a known diagnosis form a group of their own, under null.
    """
    each = dedupe_hr_readings(rates).select("signame", F.explode(valid_rates()).alias("rate"))
    means = each.groupBy("signame").agg(F.avg("rate").alias("rate"))
    return means.join(diagnoses, "signame", "left").groupBy(F.col("diagnoses").alias("diagnosis")).agg(
        F.count(F.lit(1)).alias("patients"), F.avg("rate").alias("mean_hr"), F.min("rate").alias("min_hr"), F.max("rate").alias("max_hr"))


def ordered_series(samples: DataFrame) -> DataFrame:
    """Position of every sample when ordered by patient, time and id."""
    return with_position(samples.select("id", "signame", "time"), ["signame", "time", "id"], name="seq")


def sample_gaps(samples: DataFrame, threshold_seconds: float = 1.0) -> DataFrame:
    """Gaps longer than the threshold between consecutive samples of a patient."""
    pairs = consecutive_pairs(samples.select("signame", "time", "id"), "signame", "time", tie="id")
    gaps = pairs.where(F.col("prev_time").isNotNull()).select(
        "signame", F.col("prev_time").alias("gap_start"), F.col("time").alias("gap_end"),
        seconds_between("time", "prev_time").alias("gap_seconds"))
    return gaps.where(F.col("gap_seconds") > F.lit(float(threshold_seconds)))


def with_chunk(df: DataFrame, seconds: int = 60, time: str = "time") -> DataFrame:
    """Tag rows with their time chunk (the unit of partitioning and expiry)."""
    return df.withColumn("chunk", bucket_index(time, seconds)).withColumn("chunk_start", bucket_start(time, seconds))


def with_batch_number(df: DataFrame, origin_micros: int, seconds: float = 2.0,
                      time: str = "time", name: str = "batch") -> DataFrame:
    """Number fixed-width batches from an origin, the first being 1."""
    return df.withColumn(name, bucket_index(time, seconds, origin_micros) + F.lit(1))


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """A 64-bit id from (signame, time) only: the same sample always gets the same id."""
    return df.withColumn(name, F.xxhash64("signame", micros("time")))
