import datetime as dt
import json
import os
import re
import tempfile

from pyspark.sql import functions as F

from pulseframe.operators import records as rec
from pulseframe.sources import files


def _headers(spark, comments_list):
    rows = [(f"r{i}", 250.0, 3, 100, ["mV"] * 3, ["I", "II", "V"], c) for i, c in enumerate(comments_list)]
    return spark.createDataFrame(rows, "signame string, fs double, n_sig int, sig_len long, "
                                       "units array<string>, sig_name array<string>, comments array<string>")


def _expected_attrs(comments):
    # Brute-force reading of the first comment's `<key>: value` pairs.
    if not comments or "<" not in comments[0]:
        return {}
    out = {}
    for k, v in re.findall(r"<([^<]*?)>:([^<]*)", comments[0]):
        out[k] = v.replace(" ", "")
    return out


def test_header_attributes(spark):
    # Invented header comments, including odd ones.
    cases = [
        ["<age>: 61 <sex>: F <diagnoses>: Aortic valve repair"],
        ["no markers here"],
        [],
        ["<age>: 50 <age>: 51 <note>: *2 grafts  ?", "<ignored>: x"],
        ["<Age>: 7 <age>: 8 <dx>: Café  au lait"],
    ]
    got = {r.signame: r.attrs for r in rec.parse_header_comments(_headers(spark, cases)).collect()}
    for i, c in enumerate(cases):
        assert got[f"r{i}"] == _expected_attrs(c)
    assert got["r0"] == {"age": "61", "sex": "F", "diagnoses": "Aorticvalverepair"}
    assert got["r3"]["age"] == "51" and got["r3"]["note"] == "*2grafts?"


def test_build_metadata_overrides_and_json(spark):
    # Invented headers: one attribute replaces a field, one fails its cast.
    hdr = _headers(spark, [["<fs>: 500 <age>: 40"], ["<n_sig>: many"]])
    meta = {r.signame: r for r in rec.build_metadata(hdr).collect()}
    assert meta["r0"].fs == 500.0 and meta["r0"].attrs == {"fs": "500", "age": "40"}
    assert meta["r1"].n_sig is None and meta["r1"].fs == 250.0
    docs = {r.signame: r.json for r in rec.metadata_json(rec.build_metadata(hdr)).collect()}
    obj = json.loads(docs["r0"])
    assert list(obj) == sorted(obj)
    assert obj["fs"] == 500.0 and obj["n_sig"] == 3 and obj["age"] == "40" and obj["units"] == ["mV"] * 3 and obj["sig_len"] == 100


def test_metadata_docs(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/metadata_docs.parquet")
    # Invented documents: a cut-off one and one with a string rate.
    extra = spark.createDataFrame([("meta/zz1_metadata.txt", '{"fs": 36'),
                                   ("meta/zz3_metadata.txt", '{"fs": 360} trailing'),
                                   ("meta/zz2_metadata.txt", '{"fs": "360", "n_sig": 3, "x": [1, 2]}')],
                                  "file_path string, content string")
    all_docs = docs.unionByName(extra)
    got = {r.signame: r for r in rec.parse_metadata_docs(all_docs).collect()}
    for r in docs.collect():
        obj = json.loads(r.content)
        name = r.file_path[len("meta/"):-len("_metadata.txt")]
        row = got[name]
        assert row.fs == float(obj["fs"])
        assert row.sig_len == obj.get("sig_len")
        assert row.units == obj.get("units")
        assert row.attrs == {k: v for k, v in obj.items() if k not in rec.HEADER_FIELDS}
    assert "zz1" not in got and got["zz2"].fs is None and got["zz2"].attrs["x"] == "[1,2]"
    rejected = [r.file_path for r in rec.rejected_metadata_docs(all_docs).collect()]
    assert sorted(rejected) == ["meta/zz1_metadata.txt", "meta/zz3_metadata.txt"]


def test_manifest_names(spark):
    # Invented manifest lines with blanks, spaces, CRs and repeats.
    lines = spark.createDataFrame([(" m1 ",), ("m1\r",), ("",), ("  ",), ("M1",), ("m2",)], "line string")
    assert sorted(r.signame for r in rec.manifest_names(lines).collect()) == ["M1", "m1", "m2"]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_matrix_and_csv_layouts(spark):
    # Invented signal files: a 4-channel matrix file with a cut-off last line, blank
    # line and CRLF endings, and a CSV file with a bad time and a short line.
    v = "0.11200000000000000177635683940025"
    rows = [
        ("records/mx_signals.txt", 1, f"{v} -0.5 1e-3 80.25\r"),
        ("records/mx_signals.txt", 2, f"{v} nan 0.2 81.0\r"),
        ("records/mx_signals.txt", 3, "   \r"),
        ("records/mx_signals.txt", 4, f"{v} 0.3 0.2 82.0"),
        ("records/mx_signals.txt", 5, "0.1 0.2"),
        ("records/cs_signals.txt", 1, "2024-03-04 00:00:00.004,0.1,0.2,0.3\r"),
        ("records/cs_signals.txt", 2, "not a time,0.1,0.2,0.3"),
        ("records/cs_signals.txt", 3, "2024-03-04 00:00:00.012,0.1,0.2"),
        ("records/cs_signals.txt", 4, "2024-03-04 00:00:01,0.4,-0,5"),
    ]
    parsed = {(r.signame, r.idx): r for r in rec.parse_signal_lines(_lines(spark, rows)).collect()}
    assert sorted(parsed) == [("cs", 0), ("cs", 3), ("mx", 0), ("mx", 3)]
    assert parsed[("mx", 0)].time is None and parsed[("mx", 0)].channels == [0.112, -0.5, 0.001, 80.25]
    assert parsed[("cs", 0)].time.microsecond == 4000 and parsed[("cs", 3)].channels == [0.4, -0.0, 5.0]

    headers = spark.createDataFrame([("mx", 250.0), ("cs", 250.0)], "signame string, fs double")
    start = 1_709_510_400_000_000
    stamped = {r.idx: r.time for r in rec.restamp_sample_clock(_lines(spark, rows), headers, start).collect()}
    assert sorted(stamped) == [0, 1, 3, 4]
    assert (stamped[0].second, stamped[0].microsecond) == (0, 4000)
    assert stamped[4].microsecond == 20000

    samples = {(r.signame, r.time.microsecond) for r in rec.file_samples(_lines(spark, rows), headers, start).collect()}
    assert samples == {("mx", 4000), ("mx", 16000), ("cs", 4000), ("cs", 0)}
    no_header = rec.file_samples(_lines(spark, rows), headers.where("signame = 'cs'"), start)
    assert {r.signame for r in no_header.collect()} == {"cs"}


def test_null_attribute_is_json_text(spark):
    # Invented document with a null, a text that says null, and a nested value.
    docs = spark.createDataFrame([("meta/a_metadata.txt", '{"fs": 250, "x": null, "y": "null", "z": {"k": null}}')], "file_path string, content string")
    assert rec.parse_metadata_docs(docs).first().attrs == {"x": "null", "y": "null", "z": '{"k":null}'}


def test_downloaded_metadata_files(spark, tmp_path):
    # Invented files as a downloader leaves them, one spread over lines, one with a name that paths escape.
    (tmp_path / "meta").mkdir()
    (tmp_path / "meta" / "m1_metadata.txt").write_text('{\n "fs": 250,\n "age": "61"\n}\n')
    (tmp_path / "meta" / "m 2+%_metadata.txt").write_text('{"fs": 360}')
    (tmp_path / "meta" / "m1_signals.txt").write_text("0.1 0.2 0.3")
    got = {r.signame: (r.fs, r.attrs) for r in rec.parse_metadata_docs(files.read_metadata_docs(spark, str(tmp_path))).collect()}
    assert got == {"m1": (250.0, {"age": "61"}), "m 2+%": (360.0, {})}


def test_long_recordings_have_ordered_parts(spark, tmp_path):
    lines = spark.range(20_000).select(F.lit("m1").alias("signame"), (-F.col("id")).alias("at"), F.col("id").cast("string").alias("line"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        files.write_recordings(lines, f"{tmp_path}/s", ["at"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert len([f for f in os.listdir(f"{tmp_path}/s/signame=m1") if f.startswith("part-")]) > 1
    back = files.read_signal_files(spark, f"{tmp_path}/s")
    assert back.where(F.col("line_no") != 20_000 - F.col("line").cast("long")).count() == 0 and back.count() == 20_000
