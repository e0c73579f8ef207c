"""JSON export elements: strict parsing, classification, and mapping of drifting key names onto
the typed applicant columns.

Each element is parsed once into VARIANT. A record is an element whose value is an object;
everything else (invalid text, arrays, strings, numbers, booleans, null) is kept with its type so
that it can be quarantined instead of silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json_values as J
from ..session import apply_required_conf
from .fs import path_exists
from .tables import read_for_parsing

# Source keys per target column, in priority order: the first truthy value wins, else the last.
KEY_CHAINS = {
    "url": ["url", "overview_url", "entry_url", "page_url"],
    "program": ["program_name", "program", "program_name_clean", "llm-generated-program", "llm_generated_program"],
    "comments": ["comments"],
    "date_added": ["date_added"],
    "status": ["applicant_status"],
    "term": ["semester_year_start", "start_term"],
    "us_or_international": ["international_or_american", "citizenship", "us_or_international"],
    "gpa": ["gpa"],
    "gre": ["gre_score", "gre_general"],
    "gre_v": ["gre_v_score", "gre_verbal"],
    "gre_aw": ["gre_aw"],
    "degree": ["masters_or_phd", "degree_level"],
    "llm_generated_program": ["program_name_clean", "llm-generated-program", "llm_generated_program"],
    "llm_generated_university": ["university_clean", "llm-generated-university", "llm_generated_university"],
}

# One fixed source key per column, as read by the earlier loader.
FIXED_KEYS = {
    "program": "program", "comments": "comments", "date_added": "date_added", "url": "overview_url",
    "status": "applicant_status", "term": "start_term", "us_or_international": "citizenship", "gpa": "gpa",
    "gre": "gre_general", "gre_v": "gre_verbal", "gre_aw": "gre_aw", "degree": "degree_level",
    "llm_generated_program": "llm-generated-program", "llm_generated_university": "llm-generated-university",
}

NUMBER_COLUMNS = ["gpa", "gre", "gre_v", "gre_aw"]
RECORD_ORDER = ["program", "comments", "date_added", "url", "status", "term", "us_or_international", "gpa", "gre",
                "gre_v", "gre_aw", "degree", "llm_generated_program", "llm_generated_university"]


def parse_elements(raw: DataFrame, body: str = "body") -> DataFrame:
    """Add ``elem`` (VARIANT or null when invalid) and ``element_type`` to raw element rows."""
    elem = J.parse_element(F.col(body))
    return (raw.withColumn("elem", elem)
            .withColumn("element_type", F.coalesce(J.variant_type(F.col("elem")), F.lit("invalid"))))


def export_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct export elements (source_file, pos, body) parsed, copies counted once."""
    apply_required_conf(spark)
    return parse_elements(read_for_parsing(spark, data_dir, "applicant_json"))


def classify(elements: DataFrame) -> DataFrame:
    """source_file, pos, element_type, is_record, n_keys."""
    keys = F.map_keys(F.try_variant_get(F.col("elem"), "$", "map<string,variant>"))
    is_obj = F.col("element_type") == "object"
    return elements.select("source_file", "pos", "element_type", is_obj.alias("is_record"),
                           F.when(is_obj, F.size(keys)).cast("int").alias("n_keys"))


def records(elements: DataFrame) -> DataFrame:
    """Only the object elements, with the object in ``rec``."""
    return elements.filter(F.col("element_type") == "object").select("source_file", "pos", F.col("elem").alias("rec"))


def chosen_value(rec: Column, keys: list[str]) -> Column:
    """The VARIANT value the loader picks for a column: first truthy key, else the last key.

    For a handful of columns; to map whole records use :func:`pick_values`, which evaluates each
    key and its truthiness once.
    """
    return J.truthy_coalesce(*[J.get_key(rec, k) for k in keys])


def pick_values(recs: DataFrame, chains: dict[str, list[str]], keep: list[str]) -> DataFrame:
    """Chosen VARIANT value per target column, computed in stages so that every source key is
    read once and tested for truthiness once (keeps the generated code small)."""
    keys = sorted({k for ks in chains.values() for k in ks})
    names = {k: f"_k{i}" for i, k in enumerate(keys)}
    _key_col = names.__getitem__
    values = recs.select(*keep, J.get_keys(F.col("rec"), keys).alias("_v")).select(
        *keep, *[F.col("_v").getField(k).alias(_key_col(k)) for k in keys])
    flags = values.select("*", *[J.is_truthy(F.col(_key_col(k))).alias("t" + _key_col(k)) for k in keys])

    def pick(ks):
        out = None
        for k in ks[:-1]:
            c = F.col("t" + _key_col(k))
            out = F.when(c, F.col(_key_col(k))) if out is None else out.when(c, F.col(_key_col(k)))
        last = F.col(_key_col(ks[-1]))
        return last if out is None else out.otherwise(last)

    return flags.select(*keep, *[pick(ks).alias(c) for c, ks in chains.items()])


def typed_value(column: str, v: Column) -> Column:
    if column in NUMBER_COLUMNS:
        return J.variant_float(v)
    if column == "date_added":
        return J.variant_date(v)
    return J.variant_clean_text(v)


def typed_columns(picked: DataFrame, keep: list[str]) -> DataFrame:
    """Typed applicant columns from chosen values (see :func:`pick_values`)."""
    return picked.select(*keep, *[typed_value(c, F.col(c)).alias(c) for c in RECORD_ORDER])


def map_records(recs: DataFrame, fixed: bool = False) -> DataFrame:
    """source_file, pos and the fourteen typed applicant columns."""
    chains = {c: [k] for c, k in FIXED_KEYS.items()} if fixed else KEY_CHAINS
    keep = ["source_file", "pos"]
    return typed_columns(pick_values(recs, chains, keep), keep)


def read_export_files(spark: SparkSession, paths: list[str], layout: str = "lines",
                      tolerant: bool = False) -> DataFrame:
    """Export files to element rows (source_file, pos, body), the shape the loader consumes.

    ``layout="lines"``: one JSON value per line (the scalable layout; files split across tasks).
    ``layout="array"``: each file holds one JSON array; its elements become rows. A file whose
    root is not an array raises, or yields no rows when ``tolerant``; missing paths raise, or are
    skipped when ``tolerant``. An array too large to parse in one piece always raises; write such
    exports as lines. ``source_file`` is the full path. Element text is re-serialised compact JSON for array files.
    """
    apply_required_conf(spark)
    existing = [p for p in paths if path_exists(spark, p)]
    if len(existing) < len(paths) and not tolerant:
        raise FileNotFoundError(f"missing export files: {sorted(set(paths) - set(existing))}")
    if not existing:
        return spark.createDataFrame([], "source_file string, pos bigint, body string")
    if layout == "lines":
        return _numbered_lines(spark, existing)
    if layout != "array":
        raise ValueError("layout must be 'lines' or 'array'")
    files = spark.read.text(existing, wholetext=True).select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("text"))
    # A valid array can still be too large for one VARIANT value. Such a file must not pass for an empty
    # one: the built-in check of the text tells it from a broken file, and parsing it then raises.
    doc = F.try_parse_json("text")
    valid = F.json_array_length("text").isNotNull()
    parsed = files.select("source_file", F.when(doc.isNull() & valid, F.parse_json("text")).otherwise(doc).alias("doc"))
    is_array = F.coalesce(F.schema_of_variant("doc").startswith("ARRAY"), F.lit(False))
    if not tolerant:
        bad = parsed.filter(~is_array).select("source_file").limit(1).collect()
        if bad:
            raise ValueError(f"export file {bad[0][0]} is not a JSON array")
    elements = parsed.filter(is_array).select(
        "source_file", F.posexplode(F.try_variant_get("doc", "$", "array<variant>")).alias("pos", "v"))
    return elements.select("source_file", F.col("pos").cast("bigint"),
                           F.coalesce(F.to_json("v"), F.lit("null")).alias("body"))


def _numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Non-blank lines of text files with their 0-based position among the file's non-blank lines.

    A file may be split over many tasks. Each split's rows are numbered inside the split
    (monotonically increasing ids are consecutive within a task); the per-split counts, one small
    row per split ordered by the split's start offset, give each split's starting position.
    """
    lines = (spark.read.text(paths)
             .select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("block"), "value")
             .filter(F.trim("value") != "")
             .withColumn("_id", F.monotonically_increasing_id()))
    splits = lines.groupBy("source_file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("first_id"))
    before = F.sum("n").over(Window.partitionBy("source_file").orderBy("block")
                             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("source_file", "block", "first_id", F.coalesce(before, F.lit(0)).alias("offset"))
    return (lines.join(offsets, ["source_file", "block"])
            .select("source_file", (F.col("offset") + F.col("_id") - F.col("first_id")).cast("bigint").alias("pos"),
                    F.col("value").alias("body")))
