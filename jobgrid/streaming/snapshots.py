"""Keyed result tables maintained from micro-batches, merged on read.

A micro-batch does not rewrite the table.  It reduces its own rows to one
per key and writes them as a delta folder named by its batch number
(``delta/b=<n>``); every few batches the deltas are folded into a new
base (``base/v=<n>``).  Reading takes the newest complete base plus the
deltas after it and reduces them with the same merge function.  Writing a
batch therefore costs the batch's size, not the table's, and replaying a
batch after a crash overwrites its own delta with identical rows, so the
table is exactly-once although ``foreachBatch`` is at-least-once.  A
folder counts only once its ``_SUCCESS`` marker exists.  Folders a table
object wrote itself are removed one base after the one that covers them, so
a reader opened before a new base still finds its files, and a long-running
stream keeps a bounded number of folders.

The merge function must pick one row per key from any collection of
candidate rows, independently of their order: a maximum under a fixed
order (latest version) or the row of the highest batch number (running
counts) both qualify.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "_batch"


class KeyedTable:
    """A merge-on-read keyed table under ``path``."""

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame], compact_every: int = 8):
        self.path = path.rstrip("/")
        self.merge = merge
        self.compact_every = compact_every
        # Folders this instance wrote; only these are ever removed, one base after they were folded in.
        self._written: list[tuple[str, int]] = []

    # -- folder bookkeeping -------------------------------------------------
    def _complete(self, spark: SparkSession, sub: str, prefix: str) -> list[int]:
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{sub}")
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found.append(int(name[len(prefix):]))
        return sorted(found)

    def batches(self, spark: SparkSession) -> list[int]:
        return self._complete(spark, "delta", "b=")

    # -- writing --------------------------------------------------------------
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add one batch of candidate rows; fold deltas into a new base now and then."""
        spark = batch.sparkSession
        rows = batch.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
        self.merge(rows).write.mode("overwrite").parquet(f"{self.path}/delta/b={batch_id}")
        self._written.append(("delta/b=", batch_id))
        compact = (batch_id + 1) % self.compact_every == 0
        if compact and batch_id not in self._complete(spark, "base", "v="):
            # A replayed batch finds its base already complete and leaves it as is.
            folded = self.read(spark, upto=batch_id, base_below=batch_id)
            folded.write.mode("overwrite").parquet(f"{self.path}/base/v={batch_id}")
            self._written.append(("base/v=", batch_id))
            older = [v for v in self._complete(spark, "base", "v=") if v < batch_id]
            if older:
                self._drop_folded(spark, older[-1])

    def _drop_folded(self, spark: SparkSession, base: int) -> None:
        """Remove folders written by this instance that base ``base`` now covers."""
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        keep = []
        for prefix, n in self._written:
            covered = (prefix == "delta/b=" and n <= base) or (prefix == "base/v=" and n < base)
            if covered:
                folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{prefix}{n}")
                folder.getFileSystem(conf).delete(folder, True)
            else:
                keep.append((prefix, n))
        self._written = keep

    def next_batch_id(self, spark: SparkSession) -> int:
        """One past the newest batch recorded in a delta or folded into a base."""
        done = self.batches(spark) + self._complete(spark, "base", "v=")
        return (max(done) + 1) if done else 0

    # -- reading --------------------------------------------------------------
    def read(self, spark: SparkSession, upto: int | None = None, base_below: int | None = None) -> DataFrame | None:
        """The table as of batch ``upto`` (default: all complete batches).

        ``base_below`` restricts the starting base to versions older than
        it, so a base can be rebuilt without reading itself.
        """
        bases = [
            v
            for v in self._complete(spark, "base", "v=")
            if (upto is None or v <= upto) and (base_below is None or v < base_below)
        ]
        base = bases[-1] if bases else -1
        deltas = [b for b in self.batches(spark) if b > base and (upto is None or b <= upto)]
        paths = ([f"{self.path}/base/v={base}"] if bases else []) + [f"{self.path}/delta/b={b}" for b in deltas]
        if not paths:
            return None
        return self.merge(spark.read.parquet(*paths))

    def as_batch_writer(self) -> Callable[[DataFrame, int], None]:
        """This table's ``foreachBatch`` function."""
        return self.write_batch


def latest_batch_per_key(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge keeping, per key (NULL a key of its own), the row of the highest batch."""

    def merge(rows: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COL))
        return rows.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")

    return merge
