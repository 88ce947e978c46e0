"""Record-level inputs: manifest, metadata documents, headers and signal files.

Metadata and headers are dimensions (one row per record); the operators here
parse them with built-in JSON, regex and higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.functions.messages import finite_number, strip_space
from pulseframe.functions.timecols import MICROS_PER_SECOND, micros
from pulseframe.operators.joins import broadcast_groups, broadcast_if_small

METADATA_PATH_PATTERN = r"(?:^|/)([^/]+)_metadata\.txt$"
SIGNAL_PATH_PATTERN = r"(?:^|/)([^/]+)_signals\.txt$"
# One `<key>: value` pair of a header comment; the value runs to the next `<`.
HEADER_PAIR_PATTERN = r"<([^<]*?)>:([^<]*)"
HEADER_FIELDS = ("fs", "n_sig", "sig_len", "units", "sig_name")

METADATA_FIELDS = T.StructType([
    T.StructField("fs", T.DoubleType()),
    T.StructField("n_sig", T.IntegerType()),
    T.StructField("sig_len", T.LongType()),
    T.StructField("units", T.ArrayType(T.StringType())),
    T.StructField("sig_name", T.ArrayType(T.StringType())),
])
OPEN_MAP = T.MapType(T.StringType(), T.StringType())


def manifest_names(lines: DataFrame, col: str = "line") -> DataFrame:
    """Listed record names: trimmed, blanks dropped, each once."""
    name = strip_space(F.col(col))
    return lines.select(name.alias("signame")).where(F.length("signame") > 0).distinct()


def name_from_path(path: Column | str, pattern: str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.when(p.rlike(pattern), F.regexp_extract(p, pattern, 1))


def is_json_object(content: str) -> Column:
    """Whether a text column holds one JSON object and nothing else."""
    # Inside an array, text after the object makes the whole invalid.
    alone = F.size(F.from_json(F.concat(F.lit("["), content, F.lit("]")), T.ArrayType(OPEN_MAP))) == 1
    return F.coalesce(F.from_json(content, OPEN_MAP).isNotNull() & alone, F.lit(False))


def classify_metadata_docs(docs: DataFrame) -> DataFrame:
    """Parse every metadata document; ``ok`` is false when it is not one JSON object."""
    typed = F.from_json("content", METADATA_FIELDS)
    others = F.map_filter(F.from_json("content", OPEN_MAP), lambda k, v: ~k.isin(*HEADER_FIELDS))
    attrs = F.transform_values(others, lambda k, v: F.coalesce(v, F.lit("null")))  # the JSON text of a null
    return docs.select(
        "file_path",
        name_from_path("file_path", METADATA_PATH_PATTERN).alias("signame"),
        is_json_object("content").alias("ok"),
        typed.alias("_pf_typed"),
        attrs.alias("attrs"))


def parse_metadata_docs(docs: DataFrame) -> DataFrame:
    """One typed row per parsable metadata document."""
    parsed = classify_metadata_docs(docs).where(F.col("ok") & F.col("signame").isNotNull())
    return parsed.select("signame", *[F.col("_pf_typed")[f].alias(f) for f in HEADER_FIELDS], "attrs")


def rejected_metadata_docs(docs: DataFrame) -> DataFrame:
    """Documents that are not valid JSON objects, by path (for quarantine)."""
    return classify_metadata_docs(docs).where(~F.col("ok")).select("file_path", F.lit("invalid_json").alias("reason"))


def sampling_rates(docs: DataFrame) -> DataFrame:
    """(signame, fs) for patients whose metadata parses and has a numeric fs."""
    return parse_metadata_docs(docs).where(F.col("fs").isNotNull()).select("signame", "fs")


def text_attribute(docs: DataFrame, name: str) -> DataFrame:
    """(signame, ``name``) for patients whose metadata has a text under that key; one row per patient."""
    found = F.try_variant_get(F.try_parse_json("content"), f"$.{name}", "variant")
    text = F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(F.try_parse_json("content"), f"$.{name}", "string"))
    valid = classify_metadata_docs(docs).where("ok").select("file_path", "signame").distinct()
    named = docs.select("file_path", text.alias(name)).join(valid, "file_path").where(F.col(name).isNotNull() & F.col("signame").isNotNull())
    return named.groupBy("signame").agg(F.min(name).alias(name))


def patient_attributes(docs: DataFrame) -> DataFrame:
    """(file_path, fs, age, sex, diagnoses) of each metadata document.

    ``fs`` must be a number, ``sex`` and ``diagnoses`` texts, and ``age`` digits, as a number or
    a text; others are null. All are null if the document is not one JSON object.
    """
    parsed = F.when(is_json_object("content"), F.try_parse_json("content"))

    def typed(name: str, types: str, to: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
        return F.when(kind.rlike(types), F.try_variant_get(parsed, f"$.{name}", to)).alias(name)

    written = F.when(is_json_object("content"), F.get_json_object("content", "$.age"))
    age = F.when(written.rlike(r"\A[0-9]+\z"), F.coalesce(written.try_cast("double"), F.lit(float("inf"))))
    found = docs.select("file_path", typed("fs", "INT|DECIMAL|DOUBLE|FLOAT", "double"), age.alias("age"),
                        typed("sex", "^STRING$", "string"), typed("diagnoses", "^STRING$", "string"))
    # A repeated document must not repeat its patient.
    return found.groupBy("file_path").agg(F.max(F.struct("fs", "age", "sex", "diagnoses")).alias("a")).select("file_path", "a.*")


def attach_sampling_rate(df: DataFrame, rates: DataFrame, default_fs: float | None = None) -> DataFrame:
    """Each row gets its own patient's fs; ``default_fs`` fills patients without one."""
    joined = df.join(rates.select("signame", "fs"), "signame", "left")
    if default_fs is not None:
        joined = joined.withColumn("fs", F.coalesce(F.col("fs"), F.lit(float(default_fs))))
    return joined


def header_attributes(comments: str | Column = "comments") -> Column:
    """Map of `<key>: value` pairs in the first comment; spaces deleted from values.

    No comment, or a first comment without `<`, gives an empty map. A
    repeated key keeps its last value.
    """
    c = F.col(comments) if isinstance(comments, str) else comments
    first = F.get(c, 0)
    keys = F.regexp_extract_all(first, F.lit(HEADER_PAIR_PATTERN), 1)
    values = F.transform(F.regexp_extract_all(first, F.lit(HEADER_PAIR_PATTERN), 2),
                         lambda v: F.replace(v, F.lit(" "), F.lit("")))
    pairs = F.arrays_zip(keys.alias("k"), values.alias("v"))
    last_only = F.filter(pairs, lambda e, i: ~F.array_contains(
        F.slice(keys, i + 2, F.greatest(F.size(keys) - i - 1, F.lit(0))), e["k"]))
    parsed = F.map_from_arrays(F.transform(last_only, lambda e: e["k"]), F.transform(last_only, lambda e: e["v"]))
    empty = F.create_map().cast(OPEN_MAP)
    return F.when(first.isNull() | ~first.contains("<"), empty).otherwise(F.coalesce(parsed, empty))


def parse_header_comments(headers: DataFrame) -> DataFrame:
    return headers.select("signame", header_attributes("comments").alias("attrs"))


def build_metadata(headers: DataFrame) -> DataFrame:
    """Header fields merged with the comment attributes; an attribute wins on a name clash."""
    with_attrs = headers.withColumn("attrs", header_attributes("comments"))
    a = F.col("attrs")
    fields = {
        "fs": F.when(a.getItem("fs").isNotNull(), a.getItem("fs").try_cast("double")).otherwise(F.col("fs")),
        "n_sig": F.when(a.getItem("n_sig").isNotNull(), a.getItem("n_sig").try_cast("int")).otherwise(F.col("n_sig")),
        "sig_len": F.when(a.getItem("sig_len").isNotNull(), a.getItem("sig_len").try_cast("long")).otherwise(F.col("sig_len")),
        "units": F.when(a.getItem("units").isNotNull(), F.from_json(a.getItem("units"), T.ArrayType(T.StringType()))).otherwise(F.col("units")),
        "sig_name": F.when(a.getItem("sig_name").isNotNull(), F.from_json(a.getItem("sig_name"), T.ArrayType(T.StringType()))).otherwise(F.col("sig_name")),
    }
    return with_attrs.select("signame", *[c.alias(n) for n, c in fields.items()], "attrs")


def metadata_json(metadata: DataFrame) -> DataFrame:
    """(signame, json): one JSON object per record with fields and attributes at
    the top level and keys sorted, the layout of the metadata files."""
    field_entries = [F.struct(F.lit(f).alias("key"), F.to_json(F.array(F.col(f))).alias("json")) for f in HEADER_FIELDS]
    others = F.map_filter("attrs", lambda k, v: ~k.isin(*HEADER_FIELDS))
    attr_entries = F.transform(F.map_entries(others), lambda e: F.struct(
        e["key"].alias("key"), F.to_json(F.array(e["value"])).alias("json")))
    return metadata.select("signame", _json_object(F.concat(F.array(*field_entries), attr_entries)).alias("json"))


def _json_object(entries: Column) -> Column:
    """A JSON object with sorted keys from ``(key, json)`` entries, whose values are written as one-element JSON arrays."""
    def bare(json: Column) -> Column:
        return json.substr(F.lit(2), F.length(json) - 2)

    body = F.array_join(F.transform(F.array_sort(entries), lambda e: F.concat(bare(F.to_json(F.array(e["key"]))), F.lit(": "), bare(e["json"]))), ", ")
    return F.concat(F.lit("{"), body, F.lit("}"))


def recording_metadata(samples: DataFrame, docs: DataFrame, folder: str = "meta/") -> DataFrame:
    """(signame, json): the metadata file that goes with each patient's stored recording.

    It holds everything in the patient's document ``<folder><signame>_metadata.txt``,
    if that is a JSON object, and the number of leads and rows of the recording.
    """
    counts = samples.groupBy("signame").agg(F.count(F.lit(1)).alias("rows"))
    valid = docs.where(is_json_object("content")).groupBy("file_path").agg(F.min("content").alias("content"))
    known = counts.join(broadcast_if_small(valid), F.concat(F.lit(folder), "signame", F.lit("_metadata.txt")) == F.col("file_path"), "left")
    values = F.map_filter(F.from_json("content", "map<string,variant>"), lambda k, v: ~k.isin("n_sig", "sig_len"))
    kept = F.transform(F.map_entries(values), lambda e: F.struct(e["key"].alias("key"), F.coalesce(F.to_json(F.array(e["value"])), F.lit("[null]")).alias("json")))
    own = [F.struct(F.lit(k).alias("key"), F.to_json(F.array(v)).alias("json")) for k, v in (("n_sig", F.lit(3)), ("sig_len", F.col("rows")))]
    return known.select("signame", _json_object(F.concat(F.array(*own), F.coalesce(kept, F.array().cast("array<struct<key:string,json:string>>")))).alias("json"))


def matrix_line(leads: tuple[str, ...] = ("ecg1", "ecg2", "ecg3")) -> Column:
    """One line of a matrix signal file: values with 32 decimals between spaces."""
    def text(c: str) -> Column:
        v = F.col(c)
        return (F.when(v.isNull() | F.isnan(v), "nan").when(v == float("inf"), "inf").when(v == float("-inf"), "-inf")
                .otherwise(F.format_string("%.32f", v)))

    return F.concat_ws(" ", *map(text, leads))


def recordings_from_files(lines: DataFrame, metadata: DataFrame) -> DataFrame:
    """Samples of matrix signal files by position, with the rate and length that the metadata files state.

    Every line is a row, also with values that are not finite. ``fs`` is null
    unless the file has a number there.
    """
    values = F.split("line", " ")
    fields = F.from_json("content", "fs double, sig_len long")
    fs = F.when(F.abs(fields["fs"]) < float("inf"), fields["fs"])  # texts such as "NaN" are read as numbers
    stated = metadata.select("signame", fs.alias("fs"), fields["sig_len"].alias("sig_len"))
    samples = lines.select("signame", (F.col("line_no") - 1).alias("idx"), *(F.get(values, i).try_cast("double").alias(f"ecg{i + 1}") for i in range(3)))
    return samples.join(broadcast_if_small(stated), "signame", "left").select("signame", "idx", "ecg1", "ecg2", "ecg3", "fs", "sig_len")


def signal_line_fields(lines: DataFrame) -> DataFrame:
    """Split raw signal-file lines into layout, time text and value texts."""
    text = strip_space(F.col("line"))
    is_csv = text.contains(",")
    csv_parts = F.split(text, ",", -1)
    matrix_parts = F.split(text, r"\s+", -1)
    return lines.select(
        name_from_path("file_path", SIGNAL_PATH_PATTERN).alias("signame"),
        "file_path", "line_no",
        (F.length(text) == 0).alias("blank"),
        is_csv.alias("is_csv"),
        F.when(is_csv, F.get(csv_parts, 0)).alias("time_text"),
        F.when(is_csv, F.slice(csv_parts, 2, F.greatest(F.size(csv_parts) - 1, F.lit(1))))
         .otherwise(matrix_parts).alias("value_texts"))


def zoneless_utc(text: Column) -> Column:
    """Read a zone-less date-time text as a UTC instant (null if it does not parse)."""
    return F.concat(F.trim(text), F.lit("+00:00")).try_cast("timestamp")


def parse_signal_lines(lines: DataFrame, min_values: int = 3) -> DataFrame:
    """Samples of signal files in either layout, keyed by record and position.

    CSV lines carry a zone-less UTC time and channel values; matrix lines
    carry only values. Blank lines, unparsable CSV times, lines with fewer
    than ``min_values`` values or any non-finite value are skipped.
    """
    f = signal_line_fields(lines)
    values = F.transform("value_texts", lambda t: finite_number(strip_space(t)))
    time = F.when(F.col("is_csv"), zoneless_utc(F.col("time_text")))
    parsed = f.select("signame", (F.col("line_no") - 1).alias("idx"), "blank", "is_csv",
                      time.alias("time"), values.alias("channels"))
    ok = (~F.col("blank") & F.col("signame").isNotNull()
          & (~F.col("is_csv") | F.col("time").isNotNull())
          & (F.size("channels") >= min_values)
          & F.forall("channels", lambda v: v.isNotNull()))
    return parsed.where(ok).select("signame", "idx", "time", "channels")


def matrix_records(lines: DataFrame) -> DataFrame:
    """Records whose file is in matrix layout (line 1 has no comma)."""
    first = lines.where(F.col("line_no") == 1)
    return first.where(~F.col("line").contains(",")).select(
        name_from_path("file_path", SIGNAL_PATH_PATTERN).alias("signame")).distinct()


def sample_clock(start_micros: int, line_no: Column, fs: Column) -> Column:
    """start + line_no / fs seconds, rounded to the nearest microsecond."""
    offset = F.round(line_no.cast("double") * F.lit(float(MICROS_PER_SECOND)) / fs).cast("long")
    return F.timestamp_micros(F.lit(start_micros) + offset)


def restamp_sample_clock(lines: DataFrame, headers: DataFrame, start_micros: int) -> DataFrame:
    """Times from the record's sample clock for non-blank lines of matrix files."""
    matrix = matrix_records(lines)
    body = (lines.select(name_from_path("file_path", SIGNAL_PATH_PATTERN).alias("signame"), "line_no",
                         (F.length(strip_space(F.col("line"))) > 0).alias("filled"))
            .where("filled"))
    timed = body.join(matrix, "signame", "left_semi").join(headers.select("signame", "fs"), "signame")
    return timed.select("signame", (F.col("line_no") - 1).alias("idx"),
                        sample_clock(start_micros, F.col("line_no"), F.col("fs")).alias("time"))


def file_samples(lines: DataFrame, headers: DataFrame, start_micros: int) -> DataFrame:
    """(signame, time, ecg1..3) from signal files for publishing.

    CSV lines give their own time and the next three fields; matrix lines
    give the first three numbers timed by the record's sample clock, so a
    matrix file without a header gives no rows.
    """
    f = signal_line_fields(lines).where(~F.col("blank") & F.col("signame").isNotNull())
    leads = [finite_number(strip_space(F.get("value_texts", i))) for i in range(3)]
    with_fs = f.join(headers.select("signame", "fs"), "signame", "left")
    time = F.when(F.col("is_csv"), zoneless_utc(F.col("time_text"))).otherwise(
        F.when(F.col("fs") > 0, sample_clock(start_micros, F.col("line_no"), F.col("fs"))))
    rows = with_fs.select("signame", time.alias("time"), *[l.alias(f"ecg{i}") for i, l in enumerate(leads, 1)])
    return rows.where(F.col("time").isNotNull() & F.col("ecg1").isNotNull()
                      & F.col("ecg2").isNotNull() & F.col("ecg3").isNotNull())


def append_recordings(samples: DataFrame, rates: DataFrame) -> DataFrame:
    """Continue each patient's series with a second recording on its sample clock.

    The second recording here is the patient's own rows replayed: copy k of
    row r_k is stamped last + (k+1)/fs. Patients without fs keep part 1 only.
    """
    from pulseframe.operators.ordering import with_position

    base = samples.select("id", "signame", "time", "ecg1", "ecg2", "ecg3")
    first = base.select("signame", F.lit(1).alias("part"), "time", "ecg1", "ecg2", "ecg3")
    last = base.groupBy("signame").agg(F.max(micros("time")).alias("_pf_last"))
    numbered = with_position(base.join(broadcast_if_small(rates.select("signame", "fs")), "signame"),
                             ["time", "id"], ["signame"], "_pf_k")
    step = F.round(F.col("_pf_k").cast("double") * F.lit(float(MICROS_PER_SECOND)) / F.col("fs")).cast("long")
    second = (numbered.join(broadcast_groups(last), "signame")
              .select("signame", F.lit(2).alias("part"),
                      F.timestamp_micros(F.col("_pf_last") + step).alias("time"),
                      "ecg1", "ecg2", "ecg3"))
    return first.unionByName(second)
