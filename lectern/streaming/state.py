"""A keyed table that a stream keeps up to date, rewriting only the parts a batch touches."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_PARTS = 32


class StateTable:
    """One row per key in ``path``, split into ``STATE_PARTS`` parts by a hash of the key.

    Batch n writes the parts that hold its keys to ``v=<n>/part=<p>``; the newest
    complete version of each part is the table.  A replayed batch starts from the
    versions before it, so they stay until the next batch has begun.  Older ones
    are removed if this object wrote them; those of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType):
        self.spark, self.path, self.keys, self.schema = spark, path, keys, schema
        self.part = F.pmod(F.hash(*keys), F.lit(STATE_PARTS)).alias("part")
        self.written: set[tuple[int, int]] = set()

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Replace the rows of the batch's keys; for ``foreachBatch``."""
        updated = batch.select(*self.schema.names, self.part).persist()
        touched = [row["part"] for row in updated.select("part").distinct().collect()]
        if touched:
            newest = self.versions(before=batch_id)
            stored = self.rows({p: newest[p] for p in touched if p in newest})
            # Null is a key value like any other.
            new = updated.select(*[F.col(k).alias(f"new_{k}") for k in self.keys])
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in self.keys])
            kept = stored.join(new, same, "left_anti").select("*", self.part)
            (kept.unionByName(updated).repartition("part")
                 .write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/v={batch_id}"))
            self.written |= {(batch_id, p) for p in touched}
            self.drop_before(newest)
        updated.unpersist()

    def read(self) -> DataFrame:
        """The table after the last complete batch."""
        return self.rows(self.versions())

    def rows(self, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/v={v}/part={p}" for p, v in versions.items()])

    def versions(self, before: int | None = None) -> dict[int, int]:
        """The newest complete version of each part, optionally of those before a batch."""
        found: dict[int, int] = {}
        for folder in self.folders(self.path, "v="):
            if (before is None or folder < before) and self.exists(f"{self.path}/v={folder}/_SUCCESS"):
                for part in self.folders(f"{self.path}/v={folder}", "part="):
                    found[part] = max(folder, found.get(part, folder))
        return found

    def drop_before(self, needed: dict[int, int]) -> None:
        """Remove parts written by this object that are older than the needed version."""
        old = {(v, p) for v, p in self.written if v < needed.get(p, v)}
        self.written -= old
        in_use = {v for v, _ in self.written}
        for v, p in old:
            self.delete(f"{self.path}/v={v}/part={p}")
        for v in {v for v, _ in old} - in_use:
            self.delete(f"{self.path}/v={v}")

    def located(self, path: str):
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def exists(self, path: str) -> bool:
        fs, jpath = self.located(path)
        return fs.exists(jpath)

    def delete(self, path: str) -> None:
        fs, jpath = self.located(path)
        fs.delete(jpath, True)

    def folders(self, path: str, prefix: str) -> list[int]:
        """The numbers of the folders called ``<prefix><number>`` in a folder."""
        fs, jpath = self.located(path)
        names = [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []
        return [int(name[len(prefix):]) for name in names if name.startswith(prefix)]
