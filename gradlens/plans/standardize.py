"""Name standardisation: model replies to standard names, snapping to the canonical university
list, clustering of spelling variants the list does not cover, and the full pull job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json_values as J
from ..functions.text import clean_date, collapse_ws, strip_ws
from ..operators.dedupe import AppendTable, first_wins
from ..operators.similarity import connected_components, similar_pairs, snap_to_list
from ..schema import PAGE_RECORD_FIELDS, RECORD_NAMES
from ..session import apply_required_conf, scratch_dir
from ..sources import json_records as JR
from ..sources.tables import read_table, spread
from .crawling import ROW_KEY, crawl_records
from .loading import applicants_table
from .questions import dashboard_frame

SNAP_THRESHOLD = 0.9


def canon_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "canon_universities")


def json_block(text: Column) -> Column:
    """The text from the first '{' through the first '}' after it; null when there is none."""
    return F.nullif(F.regexp_extract(text, r"(?s)(\{[^}]*\})", 1), F.lit(""))


def reply_fields(replies: DataFrame) -> DataFrame:
    """Adds ok, std_program, std_university read from the first JSON object of ``reply``."""
    staged = replies.select("*", J.parse_element(json_block(F.col("reply"))).alias("_b"))
    obj = F.coalesce(J.variant_type(F.col("_b")) == "object", F.lit(False))

    def text_field(key):
        v = J.get_key(F.col("_b"), key)
        return F.when(obj & J.is_json_string(v), F.try_variant_get(v, "$", "string"))

    return staged.select(*replies.columns, obj.alias("ok"), text_field("standardized_program").alias("std_program"),
                         text_field("standardized_university").alias("std_university"))


def extract_json_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """First JSON object of each model reply and its two standardised fields."""
    apply_required_conf(spark)
    replies = spread(read_table(spark, data_dir, "model_replies"))
    return reply_fields(replies).select("reply_id", "ok", "std_program", "std_university")


def raw_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct string values of the ``university`` key in the export records, as written."""
    recs = JR.records(JR.export_elements(spark, data_dir))
    v = J.get_key(F.col("rec"), "university")
    return recs.select(F.when(J.is_json_string(v), F.try_variant_get(v, "$", "string")).alias("university_raw")) \
        .filter(F.col("university_raw").isNotNull()).distinct()


def canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap raw university names to the canonical list at similarity 0.9, else keep them."""
    snapped = snap_to_list(raw_universities(spark, data_dir), "university_raw", canon_list(spark, data_dir),
                           "university", SNAP_THRESHOLD)
    return snapped.select("university_raw", "canonical", "score", "snapped")


def latest_replies(replies: DataFrame) -> DataFrame:
    """One reply per url: the latest created_at, ties by the larger reply_id."""
    best = replies.groupBy("url").agg(F.max(F.struct("created_at", "reply_id", "reply")).alias("w"))
    return best.select("url", F.col("w.reply_id").alias("reply_id"), F.col("w.reply").alias("reply"))


def standard_names(spark: SparkSession, data_dir: str, urls: DataFrame) -> DataFrame:
    """url, std_program, std_university, reply_id for every url of ``urls``."""
    replies = latest_replies(read_table(spark, data_dir, "model_replies").join(urls.select("url"), "url", "left_semi"))
    fields = reply_fields(replies).select(
        "url", "reply_id", F.nullif(strip_ws(F.col("std_program")), F.lit("")).alias("std_program"),
        F.nullif(strip_ws(F.col("std_university")), F.lit("")).alias("uni"))
    snapped = snap_to_list(fields.select(F.col("uni")), "uni", canon_list(spark, data_dir), "university",
                           SNAP_THRESHOLD)
    named = fields.join(snapped.select("uni", "canonical"), "uni", "left")
    return (urls.select("url").join(named, "url", "left")
            .select("url", "std_program", F.col("canonical").alias("std_university"), "reply_id"))


def standardize_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Standard program and canonical university for each applicant url from its latest model
    reply; writes the applicants table with the standardised columns filled for matched urls."""
    apply_required_conf(spark)
    apps = read_table(spark, data_dir, "applicants")
    names = standard_names(spark, data_dir, apps)
    out = root or scratch_dir(spark, "standardized")
    path = f"{out}/names"
    names.write.mode("overwrite").parquet(path)
    names = spark.read.parquet(path)
    updated = (apps.join(names, "url", "left")
               .withColumn("llm_generated_program", F.coalesce("std_program", "llm_generated_program"))
               .withColumn("llm_generated_university", F.coalesce("std_university", "llm_generated_university"))
               .select(*apps.columns))
    updated.write.mode("overwrite").parquet(f"{out}/applicants")
    return names


def _clusters(spark: SparkSession, names: DataFrame, either_order: bool) -> DataFrame:
    """``names`` (name, form, rows) with cluster, the smallest name that chains of close forms lead to, and
    cluster_size."""
    work = scratch_dir(spark, "name-clusters")
    names.write.parquet(f"{work}/names")
    names = spark.read.parquet(f"{work}/names")
    forms = names.select(F.col("form").alias("name")).distinct()
    similar_pairs(forms, SNAP_THRESHOLD, either_order).write.parquet(f"{work}/pairs")
    comp = connected_components(forms, spark.read.parquet(f"{work}/pairs"), f"{work}/labels").withColumnRenamed("name", "form")
    placed = names.join(comp, "form")
    sized = placed.groupBy("component").agg(F.min("name").alias("cluster"), F.count(F.lit(1)).alias("cluster_size"))
    return placed.join(sized, "component").select("name", "cluster", "cluster_size", "rows")


def university_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of standardised university names grouped by chains of close matches."""
    name = F.col("llm_generated_university")
    counts = (read_table(spark, data_dir, "applicants").filter(name.isNotNull()).groupBy(name.alias("name"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return _clusters(spark, counts.withColumn("form", F.col("name")), either_order=False)


def program_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of standard program names, of applicants and of model replies, grouped by chains of
    close matches. Case and the amount of white space don't count."""
    apply_required_conf(spark)
    names = read_table(spark, data_dir, "applicants").select(F.col("llm_generated_program").alias("name"))
    for table in ("model_replies", "crawl_replies"):
        names = names.unionByName(reply_fields(spread(read_table(spark, data_dir, table))).select(F.col("std_program").alias("name")))
    form = F.lower(collapse_ws("name"))
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("rows")).withColumn("form", form).filter(F.col("form") != "")
    return _clusters(spark, counts, either_order=True)


def named_records(records: DataFrame, replies: DataFrame, universities: DataFrame) -> DataFrame:
    """Crawl records with std_program and std_university from the latest model reply about their url.
    Where the reply names no university, the record's own one is snapped to the canonical list."""
    fields = reply_fields(latest_replies(replies)).select(F.col("url").alias("overview_url"), "std_program", "std_university")
    own = F.coalesce(F.nullif(strip_ws(F.col("std_university")), F.lit("")), F.nullif(strip_ws(F.col("university")), F.lit("")))
    named = records.join(fields, "overview_url", "left").withColumn("uni", own).drop("std_university")
    snapped = snap_to_list(named.select("uni"), "uni", universities, "university", SNAP_THRESHOLD)
    return named.join(snapped.select("uni", F.col("canonical").alias("std_university")), "uni", "left").drop("uni")


def crawl_to_applicant_rows(records: DataFrame) -> DataFrame:
    """Crawl records with their standard names in the typed applicant shape, mapped like export records;
    start_term_full is kept beside them."""
    rec = F.to_variant_object(F.struct(*PAGE_RECORD_FIELDS, F.col("std_program").alias("llm-generated-program"),
                                       F.col("std_university").alias("llm-generated-university")))
    keep = [*ROW_KEY, "start_term_full"]
    return JR.typed_columns(JR.pick_values(records.select(*keep, rec.alias("rec")), JR.KEY_CHAINS, keep), keep)


def run_pull(spark: SparkSession, data_dir: str, root: str, full_terms: bool = False) -> tuple[AppendTable, int]:
    """One pull: crawl pages to records, give them the standard names of their model replies, map to the
    applicant shape and insert new urls first-wins. Each stage writes its output before the next starts, and an
    exception in a stage stops the job there. Gives the table and how many rows this pull added.

    A pull works in a folder of its own: one that was stopped is finished by the next run, and a run after a
    finished one reads the pages anew. ``full_terms`` stores 'Fall 2026' instead of the season alone."""
    apply_required_conf(spark)
    table = applicants_table(spark, data_dir, f"{root}/applicants")
    load = f"pull-{table.finished_loads()}"
    out = f"{root}/{load}"
    records = crawl_records(spark, data_dir, f"{out}/crawl")
    named = named_records(records, read_table(spark, data_dir, "crawl_replies"), canon_list(spark, data_dir))
    named.write.mode("overwrite").parquet(f"{out}/named")
    crawl_to_applicant_rows(spark.read.parquet(f"{out}/named")).write.mode("overwrite").parquet(f"{out}/mapped")
    mapped = spark.read.parquet(f"{out}/mapped")
    if full_terms:
        mapped = mapped.withColumn("term", F.nullif("start_term_full", F.lit("")))
    print(f"pull: skipped_missing_url={mapped.filter(F.col('url').isNull()).count()}")
    winners = first_wins(mapped, "url", ROW_KEY, keep=RECORD_NAMES)
    return table, table.append(table.absent(winners).drop(*ROW_KEY), load, key="p_id").count()


def pull_and_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Full pull job (see :func:`run_pull`); gives the applicants table after it."""
    return run_pull(spark, data_dir, root or scratch_dir(spark, "pull"))[0].read()


def pull_and_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pull new results with their full start terms, then refresh the stored analysis summary: the number of
    loaded rows and all answers over the table as it is now. The summary is replaced only after the load."""
    out = root or scratch_dir(spark, "pull-refresh")
    table, loaded = run_pull(spark, data_dir, out, full_terms=True)
    path = f"{out}/summary"
    dashboard_frame(table.read()).select(F.lit(loaded).cast("long").alias("loaded"), "*").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


DECIDED = ["Accepted", "Rejected", "Wait listed", "Interview"]
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def latest_date(day_month: Column, until: Column) -> Column:
    """The latest date with a day and month such as '5 Mar' that isn't after ``until``; null if no year has it.
    29 February may lie up to eight years back."""
    day = F.regexp_extract(day_month, r"^([0-9]{1,2})\s+[A-Za-z]{3}$", 1)
    name = F.lower(F.regexp_extract(day_month, r"^[0-9]{1,2}\s+([A-Za-z]{3})$", 1))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), name)
    years = F.transform(F.sequence(F.lit(0), F.lit(8)), lambda back: F.try_to_date(
        F.concat_ws("-", F.year(until) - back, F.nullif(month, F.lit(0)), F.nullif(day, F.lit(""))), "yyyy-M-d"))
    return F.array_max(F.filter(years, lambda d: d <= until))


def decision_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """When universities send their decisions: crawled decisions per canonical university, decision and month,
    with the mean number of days until they were reported. The year of a decision follows from the report."""
    records = crawl_records(spark, data_dir).filter(F.col("applicant_status").isin(DECIDED))
    dated = (records.select("university", "applicant_status", "status_date", clean_date("date_added").alias("added"))
             .withColumn("decided", latest_date(F.col("status_date"), F.col("added"))).filter("decided IS NOT NULL"))
    snapped = snap_to_list(dated, "university", canon_list(spark, data_dir), "university", SNAP_THRESHOLD)
    named = dated.join(snapped.select("university", "canonical"), "university").drop("university")
    return (named.groupBy(F.col("canonical").alias("university"), "applicant_status", F.trunc("decided", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("decided").alias("first_date"), F.max("decided").alias("last_date"),
                 F.avg(F.date_diff("added", "decided")).alias("avg_delay")))


# Common abbreviations in raw program text, expanded before matching (lower case, whole words).
PROGRAM_ABBREVIATIONS = {"cs": "computer science", "comp sci": "computer science", "ee": "electrical engineering",
                         "ece": "electrical and computer engineering", "me": "mechanical engineering",
                         "stats": "statistics"}
UNIVERSITY_ABBREVIATIONS = {"cmu": "carnegie mellon university", "jhu": "johns hopkins university",
                            "mit": "massachusetts institute of technology", "m.i.t.": "massachusetts institute of technology",
                            "univ": "university", "univ.": "university"}


def _expand(text: Column, table: dict[str, str]) -> Column:
    out = F.lower(F.regexp_replace(strip_ws(text), r"(?U)\s+", " "))
    for short, full in table.items():
        out = F.regexp_replace(out, rf"(?U)(^|\s){short.replace('.', chr(92) + '.')}(?=\s|$)", f"$1{full}")
    return out


def _snap_case_insensitive(keys: DataFrame, key: str, names: DataFrame, name: str) -> DataFrame:
    """key -> canonical name, comparing lower-cased text; keys without a close name keep null."""
    # One spelling per lower-cased name: the smallest in binary order (title case before lower case).
    ref = names.groupBy(F.lower(F.col(name)).alias("_ref")).agg(F.min(name).alias("_name"))
    snapped = snap_to_list(keys, key, ref, "_ref", SNAP_THRESHOLD)
    return (snapped.join(ref, snapped["canonical"] == ref["_ref"], "left")
            .select(key, F.when(F.col("snapped"), F.col("_name")).alias("name"), "score"))


def _closest_case_insensitive(keys: DataFrame, key: str, names: DataFrame, name: str) -> DataFrame:
    """As :func:`_snap_case_insensitive`, for names that grow with the data: only keys that have a close name
    are listed."""
    ref = names.groupBy(F.lower(F.col(name)).alias("_ref")).agg(F.min(name).alias("_name"))
    asked = keys.select(F.col(key).alias("name")).filter(F.col(key).isNotNull()).distinct()
    close = similar_pairs(asked, SNAP_THRESHOLD, others=ref.select(F.col("_ref").alias("name")))
    same = asked.join(ref, asked["name"] == ref["_ref"]).select(F.col("name").alias("a"), F.col("_ref").alias("b"), F.lit(1.0).alias("score"))
    best = close.unionByName(same).groupBy(F.col("a").alias(key)).agg(F.max(F.struct("score", "b")).alias("w"))
    return best.join(ref, F.col("w.b") == F.col("_ref")).select(key, F.col("_name").alias("name"), F.col("w.score").alias("score"))


def model_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard program and university names for each applicant's raw program text.

    Stands in for the language model the survey pipeline used: the text is split at its last
    comma into program and university, abbreviations are expanded, and each part is snapped
    case-insensitively at similarity 0.9 — universities to the canonical list, programs to the
    standard program names already present in the table. Parts without a close name stay null.
    """
    apply_required_conf(spark)
    apps = read_table(spark, data_dir, "applicants")
    raw = apps.select("p_id", "program")
    uni_text = F.nullif(strip_ws(F.regexp_extract(F.col("program"), r",([^,]*)$", 1)), F.lit(""))
    prog_text = F.nullif(strip_ws(F.regexp_replace(F.col("program"), r",[^,]*$", "")), F.lit(""))
    parts = raw.select("p_id", "program", _expand(prog_text, PROGRAM_ABBREVIATIONS).alias("prog_key"),
                       _expand(uni_text, UNIVERSITY_ABBREVIATIONS).alias("uni_key"))
    programs = apps.select(F.col("llm_generated_program").alias("n")).filter(F.col("n").isNotNull())
    p = _closest_case_insensitive(parts.select("prog_key"), "prog_key", programs, "n")
    u = _snap_case_insensitive(parts.select("uni_key"), "uni_key", canon_list(spark, data_dir), "university")
    return (parts.join(p.withColumnRenamed("name", "std_program").withColumnRenamed("score", "program_score"),
                       "prog_key", "left")
            .join(u.withColumnRenamed("name", "std_university").withColumnRenamed("score", "university_score"),
                  "uni_key", "left")
            .select("p_id", "program", "std_program", "std_university", "program_score", "university_score"))
