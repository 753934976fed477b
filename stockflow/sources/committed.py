"""Tables that grow by numbered batches, each of which counts as a whole or not at all.

A batch may write several tables. Every attempt writes to folders of its own,
``<root>/<table>/batch_id=<n>/attempt=<id>``; one empty file below ``<root>/commits``
then makes all of them visible. What a failed attempt left behind is never read and
never overwritten, so a repeated batch leaves each row once. A table whose batches
are partitioned can be read as a current state: of each partition, the newest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _list(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(s.getPath().toString() for s in found or [])


def commits(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed batches in order, each with the attempt that counts."""
    found: dict[int, str] = {}
    for path in _list(spark, f"{root}/commits/*"):
        number, attempt = path.rsplit("/", 1)[1].split("-")
        found.setdefault(int(number), attempt)
    return dict(sorted(found.items()))


def commit_batch(spark: SparkSession, root: str, number: int, tables: dict[str, DataFrame],
                 partition_by: str | None = None) -> bool:
    """Write a batch's tables and commit them together; False if the batch was
    committed before, in which case nothing is written."""
    if _list(spark, f"{root}/commits/{number:012d}-*"):
        return False
    attempt = uuid.uuid4().hex[:12]
    for name, df in tables.items():
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(f"{root}/{name}/batch_id={number}/attempt={attempt}")
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/commits/{number:012d}-{attempt}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, False).close()
    return True


def _read(spark: SparkSession, root: str, name: str, paths: list[str], schema: T.StructType) -> DataFrame:
    fields = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not paths:
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).option("basePath", f"{root}/{name}").parquet(*paths).select(fields.fieldNames())


def read_batches(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All committed rows of a table, with their ``batch_id``. A batch may lack the table."""
    known = {f"batch_id={n}/attempt={a}" for n, a in commits(spark, root).items()}
    written = _list(spark, f"{root}/{name}/batch_id=*/attempt=*")
    return _read(spark, root, name, [p for p in written if "/".join(p.rsplit("/", 2)[1:]) in known], schema)


def read_newest(spark: SparkSession, root: str, name: str, schema: T.StructType, partition: str,
                values: list[str] | None = None) -> DataFrame:
    """The current state of a partitioned table: each partition as the last batch that
    holds it wrote it. With ``values``, only these partitions are listed and read."""
    newest: dict[str, str] = {}
    for n, a in commits(spark, root).items():
        for path in _list(spark, f"{root}/{name}/batch_id={n}/attempt={a}/{partition}=*"):
            newest[path.rsplit("=", 1)[1]] = path
    return _read(spark, root, name, [p for v, p in newest.items() if values is None or v in values], schema)
