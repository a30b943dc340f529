"""Lake tables: Parquet writes, reads, year-partitioned layouts and the job scratch area.

Jobs that must materialise intermediate results write them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage), each run in a fresh,
uniquely named sub-folder.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run of a job, under the session's checkpoint folder.

    On a cluster the session must name a checkpoint folder on shared storage; a
    machine-local fallback would break there, so the job raises instead. A local-mode
    session without one gets a fresh local folder as its checkpoint folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base and sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastelake-ckpt-"))
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (shared storage) before running this job")
    return f"{base.rstrip('/')}/tastelake-{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``. Errors of the storage are raised, so a table
    that can't be read never passes for one that does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path`` with the given schema; no rows if nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_lake_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_lake_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Range-partition rows by the partition columns plus a row hash, so each task
    writes files for one or two partition values and a large value (a busy year) is
    spread over many tasks instead of one."""
    return df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in partition_by],
                                 F.xxhash64(*df.columns).alias("_h"))


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` as a table partitioned by ``partition_by`` (null values get the
    ``__HIVE_DEFAULT_PARTITION__`` folder), replacing the table."""
    (_clustered(df, partition_by).write.mode("overwrite")
     .partitionBy(*partition_by).parquet(path))


def reload_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; every other partition of the
    table at ``path`` keeps its files untouched (dynamic partition overwrite)."""
    (_clustered(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


#: Rows of which the borders of clustering ranges are taken, and rows of one file.
BORDER_ROWS, FILE_ROWS = 20_000, 2_000_000
MIN_FILES = 64


def _range_number(column: str, rows: list, bits: int) -> Column:
    """The number, below 2**bits, of the range that a value lies in. The ranges hold about as many
    of ``rows`` each; a null is in the first one."""
    values = sorted(r[column] for r in rows if r[column] is not None)
    borders = sorted({values[len(values) * i // 2**bits] for i in range(1, 2**bits)}) if values else []
    if not borders:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*[F.lit(b) for b in borders]), lambda b: b <= F.col(column))), F.lit(0))


def write_clustered(df: DataFrame, path: str, columns: list[str], file_rows: int = FILE_ROWS, min_files: int = MIN_FILES) -> int:
    """Write ``df`` so that each file holds a small range of every one of ``columns``, and return
    the number of rows. Parquet stores these ranges, so a filter on any of the columns skips
    most files.

    Values are numbered by ranges with equal shares of the rows, from a bounded sample; the
    bits of these numbers take turns in a Z-order curve, and files are cut along it. Rows with
    equal values are dealt to several files if they are very many."""
    n_rows = df.count()
    n_files = max(min_files, -(-n_rows // file_rows))
    bits = max(1, math.ceil(math.log2(n_files) / len(columns)))
    share = min(1.0, 2 * BORDER_ROWS / max(n_rows, 1))
    rows = df.select(*columns).sample(share, seed=7).limit(4 * BORDER_ROWS).collect()
    numbers = [_range_number(c, rows, bits) for c in columns]
    curve = F.lit(0)
    for bit in range(bits):
        for i, number in enumerate(numbers):
            curve = curve + F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(columns) + i)
    spread = F.xxhash64(*df.columns)
    placed = df.withColumns({"_curve": curve, "_spread": spread})
    (placed.repartitionByRange(n_files, "_curve", *columns, "_spread").sortWithinPartitions(*columns)
     .drop("_curve", "_spread").write.mode("overwrite").parquet(path))
    return n_rows


def spread(df: DataFrame, rows: int, task_rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to so many tasks that each gets about ``task_rows`` of its ``rows``
    at most, so that the memory of a task doesn't grow with the table."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // task_rows)), *keys)


class Workspace:
    """Tables that one run of a job writes under the checkpoint folder and reads again.

    A saved table no longer depends on recomputing its lineage, a lost executor only
    re-reads files, and Spark can split its large partitions in a join. Tables that a
    returned DataFrame still reads stay; drop the others once they are used."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = scratch_path(spark, label)
        self._made: dict[str, int] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a new table of this run and return it as read back."""
        self._made[name] = self._made.get(name, 0) + 1
        path = f"{self.root}/{name}-{self._made[name]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_older(self, name: str) -> None:
        """Delete the last but one table that this run saved under ``name``, if any."""
        if self._made.get(name, 0) > 1:
            self._delete(f"{self.root}/{name}-{self._made[name] - 1}")

    def drop(self, name: str) -> None:
        """Delete the last table that this run saved under ``name``."""
        self._delete(f"{self.root}/{name}-{self._made[name]}")

    def _delete(self, path: str) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint folder and read it back.

    Used where a job needs a fixed snapshot (for example ids assigned once and then
    joined back to themselves)."""
    return Workspace(df.sparkSession, label).save(df, "table")
