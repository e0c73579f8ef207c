"""First-wins deduplication and insert-if-absent loading into an append-only table.

First-wins is a grouped minimum over an ordering struct, not a window: the aggregation combines
partially on the map side, so a key holding a large share of the rows never lands whole in one
task. Insert-if-absent is an anti-join against the target's keys; the target only ever gets new files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.fs import path_exists


def first_wins(df: DataFrame, key: str, order: Sequence[str], keep: Sequence[str] | None = None,
               count_name: str | None = None) -> DataFrame:
    """One row per non-null ``key``: the row with the smallest ``order`` tuple, optionally with
    the number of rows carrying the key."""
    keep = [c for c in (keep if keep is not None else df.columns) if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in keep])
    aggs = [F.min(packed).alias("_w")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"_w.{c}").alias(c) for c in list(order) + keep],
                      *([count_name] if count_name else []))


class AppendTable:
    """A Parquet table made of a read-only base and of loads appended under ``root``.

    A load writes its rows into a folder of its own and then one line into ``root/loads`` that names
    the folder. Only folders named there belong to the table: a load that was cut off leaves no rows
    behind and can run again, and stored rows are never rewritten. The line also holds the largest
    surrogate key handed out so far, so new keys need no scan of the table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, base: Sequence[str] = (), key: str = "url"):
        self.spark, self.root, self.schema, self.base, self.key = spark, root.rstrip("/"), schema, list(base), key
        self.log = f"{self.root}/loads"

    def _loads(self) -> dict[str, Row]:
        """The finished loads by their names: one short line each."""
        if not path_exists(self.spark, self.log):
            return {}
        lines = self.spark.read.schema("load string, folder string, max_key long").json(self.log)
        return {line["load"]: line for line in lines.collect()}

    def finished_loads(self) -> int:
        return len(self._loads())

    def load_names(self) -> list[str]:
        return list(self._loads())

    def read_load(self, load_id: str | None) -> DataFrame:
        """The rows of one finished load; None stands for the base."""
        folders = self.base if load_id is None else [self._loads()[load_id]["folder"]]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self, exclude_load: str | None = None) -> DataFrame:
        """The whole table; ``exclude_load`` leaves out one load (used when a load is redone)."""
        folders = [line["folder"] for load, line in self._loads().items() if load != exclude_load]
        if not self.base and not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*self.base, *folders)

    def existing_keys(self, candidates: DataFrame, exclude_load: str | None = None) -> DataFrame:
        """Distinct keys of ``candidates`` that are stored already. Of the table only the key column is
        read, and a small load needs no shuffle of it."""
        stored = self.read(exclude_load).select(self.key)
        return stored.join(candidates.select(self.key), self.key, "left_semi").distinct()

    def absent(self, candidates: DataFrame, exclude_load: str | None = None) -> DataFrame:
        """Candidates whose key is not stored yet."""
        return candidates.join(self.existing_keys(candidates, exclude_load), self.key, "left_anti")

    def append(self, rows: DataFrame, load_id: str, key: str | None = None) -> DataFrame:
        """Append ``rows`` as load ``load_id`` (surrogate ``key`` assigned when given) and return the
        rows of that load as stored. A load that is finished already stays as it is."""
        loads = self._loads()
        if load_id not in loads:
            top = None
            if key:
                top = max((line["max_key"] for line in loads.values() if line["max_key"] is not None), default=None)
                if top is None:
                    top = self.read().agg(F.max(key)).first()[0] or 0
                rows = rows.withColumn(key, F.monotonically_increasing_id() + F.lit(top + 1))
            folder = f"{self.root}/parts/{load_id}-{uuid.uuid4().hex[:8]}"
            rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(folder)
            if key:
                top = max(top, self.spark.read.schema(self.schema).parquet(folder).agg(F.max(key)).first()[0] or 0)
            line = self.spark.createDataFrame([(load_id, folder, top)], "load string, folder string, max_key long")
            line.coalesce(1).write.mode("append").json(self.log)
            loads = self._loads()
        return self.spark.read.schema(self.schema).parquet(loads[load_id]["folder"])
