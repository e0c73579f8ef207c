"""The answers of the question catalogue, kept current without reading stored applicants again.

Every answer follows from counts and sums, and those of separate loads add up. So each load's are stored
once, one short row a load plus one row per program that it has new rows of, and the answers after any
load come from these rows alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedupe import AppendTable, first_wins
from ..schema import APPLICANTS, RECORD_NAMES
from ..session import apply_required_conf, scratch_dir
from ..sources.json_records import parse_elements
from ..sources.tables import read_table, spread
from .loading import ORDER, applicants_table, typed_elements
from .questions import ANSWERS, PARTIALS, TOP_PROGRAMS, answer_columns, combined_answers, partial_answers, program_counts

START = "start"  # the load that stands for the rows a table began with
LOAD = [T.StructField("run", T.LongType()), T.StructField("part", T.StringType())]
COUNTS = T.StructType([*LOAD, *[T.StructField(c, T.DoubleType() if c.startswith("s_") else T.LongType())
                                for c in ["n_rows", *PARTIALS]]])
PROGRAMS = T.StructType([*LOAD, T.StructField("program", T.StringType()), T.StructField("n", T.LongType())])
FILES = T.StructType([T.StructField("source_file", T.StringType())])
ADDED = T.StructType([*FILES.fields, *[APPLICANTS[c] for c in RECORD_NAMES]])


class AnswerSummary:
    """Counts and sums of every load under ``root``. A load is one run, which may have several parts."""

    def __init__(self, spark: SparkSession, root: str):
        self.programs = AppendTable(spark, f"{root}/programs", PROGRAMS)
        self.counts = AppendTable(spark, f"{root}/counts", COUNTS)  # written last: a run is finished once it is here

    def add(self, rows: DataFrame, load: str, parts: DataFrame | None = None) -> None:
        """Count the applicants ``rows`` as ``load``. A load that was counted before changes nothing.

        ``parts`` (column part) names the parts of the load, which follow one another by name; ``rows``
        then says in its column part where each row belongs. Parts without rows are kept."""
        if load in self.counts.load_names():
            return
        if parts is None:
            rows, parts = rows.withColumn("part", F.lit(load)), rows.sparkSession.createDataFrame([(load,)], "part string")
        run = F.lit(self.counts.finished_loads()).alias("run")
        self.programs.append(program_counts(rows, "part").select(run, "part", "program", "n"), load)
        counts = partial_answers(rows, "part").withColumnRenamed("part", "_part")
        self.counts.append(parts.join(counts, _same("part", "_part"), "left").select(run, "part", "n_rows", *PARTIALS), load)

    def cover(self, table: AppendTable) -> None:
        """Count what ``table`` holds and the summary has not counted: the first rows, then each new load."""
        counted = self.counts.load_names()
        for load in [START, *table.load_names()]:
            if load not in counted:
                self.add(table.read_load(None if load == START else load), load)

    def now(self) -> DataFrame:
        """One row: the answers over all loads."""
        return combined_answers(self.counts.read(), self.programs.read().groupBy("program").agg(F.sum("n").alias("n")))

    def history(self) -> DataFrame:
        """run, part, n_rows and the answers as they stood after each part."""
        so_far = Window.orderBy("run", "part").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a part
        totals = self.counts.read().select("run", "part", "n_rows", *[F.sum(c).over(so_far).alias(c) for c in PARTIALS])
        # Counts only grow, so a program can enter the top only by a part that has rows of it: of the
        # programs in a part, its own first few are enough.
        grown = self.programs.read().withColumn("n", F.sum("n").over(Window.partitionBy("program").orderBy("run", "part")))
        place = F.row_number().over(Window.partitionBy("run", "part").orderBy(F.desc("n"), F.asc_nulls_last("program")))
        first = (grown.withColumn("_place", place).filter(F.col("_place") <= TOP_PROGRAMS)
                 .groupBy(F.col("run").alias("_run"), F.col("part").alias("_part"))
                 .agg(F.collect_list(F.struct("program", "n")).alias("top")))
        joined = totals.join(first, (F.col("run") == F.col("_run")) & _same("part", "_part"), "left").drop("_run", "_part")
        ordered = joined.repartition(1).sortWithinPartitions("run", "part")
        return (ordered.mapInArrow(_running_top, joined.schema)
                .selectExpr("run", "part", "n_rows", *answer_columns(lambda c: c, "top")))


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _running_top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the top programs of each part by those of all parts up to it. There is one row a part."""
    best: dict[str | None, int] = {}
    for batch in batches:
        tops = []
        for top in batch.column("top").to_pylist():
            best |= {p["program"]: p["n"] for p in top or []}
            ranked = sorted(best.items(), key=lambda p: (-p[1], p[0] is None, p[0] or ""))
            best = dict(ranked[:TOP_PROGRAMS])
            tops.append([{"program": program, "n": n} for program, n in best.items()])
        at = batch.schema.get_field_index("top")
        yield batch.set_column(at, batch.schema.field(at), pa.array(tops, batch.schema.field(at).type))


def answers_by_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the JSON exports file by file, and give the catalogue's answers as they stood after each.

    A later run with the same ``root`` loads only files that are new since, and counts only their new
    applicants. One pass loads all new files: the first record of a url wins, so its file is the one
    that adds it. Each step's result is stored, and a run that was stopped is finished by the next."""
    apply_required_conf(spark)
    out = root or scratch_dir(spark, "answers-by-load")
    table, summary = applicants_table(spark, data_dir, f"{out}/applicants"), AnswerSummary(spark, f"{out}/summary")
    files, added = AppendTable(spark, f"{out}/files", FILES), AppendTable(spark, f"{out}/added", ADDED)
    summary.add(table.read_load(None), START)
    exports = read_table(spark, data_dir, "applicant_json")
    while True:
        load = f"files-{summary.counts.finished_loads()}"
        if load not in files.load_names():
            new = exports.select("source_file").subtract(files.read())
            if new.isEmpty():
                break
            files.append(new, load)
        of_load = files.read_load(load)
        if load not in added.load_names():
            # Copies of an element are equal, so the first one wins without a shuffle of the bodies.
            raw = exports.join(of_load.withColumnRenamed("source_file", "_file"), _same("source_file", "_file"), "left_semi")
            # Stored, as the load asks for the records twice: for their urls, and for what is new.
            elements = f"{scratch_dir(spark, 'answers-by-load-elements')}/typed"
            typed_elements(parse_elements(spread(raw, scan=exports))).write.parquet(elements)
            records = spark.read.parquet(elements).filter("element_type = 'object'")
            added.append(table.absent(first_wins(records, "url", ORDER, keep=RECORD_NAMES)), load)
        rows = added.read_load(load)
        table.append(rows.drop("source_file"), load, key="p_id")
        summary.add(rows.withColumnRenamed("source_file", "part"), load, of_load.withColumnRenamed("source_file", "part"))
    return (summary.history().filter("run > 0")
            .withColumns({"source_file": F.col("part"), "loaded": F.coalesce("n_rows", F.lit(0))})
            .select("source_file", "loaded", *ANSWERS))
