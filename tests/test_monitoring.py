import pytest

from pulseframe.operators import monitor
from pulseframe.plans import monitoring as m
from tests.compare import assert_same_rows

CASES = [
    (m.latest_waveforms, m.LATEST_WAVEFORMS_SQL),
    (m.latest_waveforms_per_patient, m.LATEST_WAVEFORMS_PER_PATIENT_SQL),
    (m.patient_lead_series, m.PATIENT_LEAD_SERIES_SQL),
    (m.average_hr, m.AVERAGE_HR_SQL),
    (m.average_hr_skip_missing, m.AVERAGE_HR_SKIP_MISSING_SQL),
    (m.latest_batch_hr, m.LATEST_BATCH_HR_SQL),
    (m.latest_hr_by_time, m.LATEST_HR_BY_TIME_SQL),
    (m.active_patients, m.ACTIVE_PATIENTS_SQL),
    (m.ordered_series, m.ORDERED_SERIES_SQL),
    (m.hr_history, m.HR_HISTORY_SQL),
    (m.hr_history_nested, m.HR_HISTORY_NESTED_SQL),
    (m.dedupe_hr_readings, m.DEDUPE_HR_READINGS_SQL),
    (m.lead_failure_rates, m.LEAD_FAILURE_RATES_SQL),
    (m.rate_plausibility, m.RATE_PLAUSIBILITY_SQL),
    (m.cohort_heart_rates, m.COHORT_HEART_RATES_SQL),
    (m.monitor_snapshot, m.MONITOR_SNAPSHOT_SQL),
    (m.sample_gaps, m.SAMPLE_GAPS_SQL),
    (m.assign_chunks, m.ASSIGN_CHUNKS_SQL),
    (m.tag_batch_numbers, m.TAG_BATCH_NUMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_tables, job, sql):
    assert_same_rows(job(spark, odd_tables), sql, odd_tables)


def test_implausible_rates_are_above_twice_the_median(spark):
    # Made up for the test: 150 is above twice the median of 73; exactly twice the median is not.
    rows = [("a", 70.0, 72.0, -1.0), ("a", 74.0, 150.0, float("nan")), ("b", -1.0, -1.0, float("inf")), ("c", 50.0, 50.0, 100.0)]
    found = monitor.rate_plausibility(spark.createDataFrame(rows, "signame string, hr1 double, hr2 double, hr3 double"))
    assert sorted(tuple(r[c] for c in ("signame", "rates", "median_hr", "implausible", "share")) for r in found.collect()) == [
        ("a", 4, 73.0, 1, 0.25), ("b", 0, None, 0, None), ("c", 3, 50.0, 0, 0.0)]
