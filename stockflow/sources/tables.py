"""Reading the raw feeds and writing clean tables.

Every read applies the declared schema, so nothing is inferred and a missing
column surfaces at analysis time, not mid-job. Writes go to Parquet; a snapshot
is written to a fresh path and read back, which also cuts the lineage so that a
lost executor recomputes from the written files, not from the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.schemas import RAW, STATUS_DEFAULT, TABLES, TIMESTAMP_DEFAULTS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table with its declared schema."""
    return spark.read.schema(RAW[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return it read back.

    The path must be new: a snapshot is never written over the one being read.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it on first use."""
    df.write.mode("append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that may not exist yet: its rows, or no rows with ``schema``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def conform_table(df: DataFrame, table: str, as_of=None) -> DataFrame:
    """Cast ``df`` to the columns of a clean table, in the table's order.

    A column that ``df`` lacks is filled with the table's default: ``active`` for
    a status, ``as_of`` (else the current time) for the table's own timestamp,
    NULL otherwise. A NULL that ``df`` carries stays NULL; defaults apply only to
    omitted columns. Columns the table does not have are dropped.
    """
    schema = TABLES[table]
    present = set(df.columns)
    if as_of is None:
        stamp = F.current_timestamp().cast("timestamp_ntz")
    else:
        stamp = F.lit(str(as_of)).cast("timestamp_ntz")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "status":
            cols.append(F.lit(STATUS_DEFAULT).alias(f.name))
        elif f.name in TIMESTAMP_DEFAULTS.get(table, ()):
            cols.append(stamp.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
