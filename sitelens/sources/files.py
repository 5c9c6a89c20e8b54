"""Writers and readers of stage outputs: Parquet tables, CSV and JSON documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV text is kept exactly: quotes are doubled (RFC 4180), nothing is trimmed,
# and records may span lines.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def _move(system, source, target) -> None:
    if not system.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Put what ``write`` writes to a new folder in the place of ``path``.

    All rows are computed and committed before the old output is touched. It then
    moves to the folder ``_replaced`` beside it and the new one takes its name, which
    are two renames however large the output is; if the second fails, the first is
    undone. So a run that fails leaves the old output readable, and one that is killed
    between the two leaves it in ``_replaced``. Earlier outputs stay there until their
    owner removes them.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    name = f"{target.getName()}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staged = hadoop.Path(target.getParent(), f"_staged-{name}")
    try:
        write(staged.toString())
        if system.exists(target):
            replaced = hadoop.Path(target.getParent(), "_replaced")
            system.mkdirs(replaced)
            old = hadoop.Path(replaced, name)
            _move(system, target, old)
            try:
                _move(system, staged, target)
            except Exception:
                _move(system, old, target)
                raise
        else:
            _move(system, staged, target)
    finally:
        system.delete(staged, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` whole."""
    replace_output(df.sparkSession, path, lambda to: df.write.partitionBy(*partition_by or []).parquet(to))


def read_table_at(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table and return it read back with the same schema.

    Reading with the declared schema also works when the table is empty and
    Spark wrote no data file.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, null: str = "") -> None:
    replace_output(df.sparkSession, path,
                   lambda to: df.write.options(**CSV_WRITE_OPTIONS).option("nullValue", null).csv(to))


def write_text(df: DataFrame, path: str) -> None:
    """The one string column of ``df``, a line for each row."""
    replace_output(df.sparkSession, path, lambda to: df.write.option("lineSep", "\n").text(to))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def all_text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def reject_non_finite(df: DataFrame) -> DataFrame:
    """Fail the job if any double or float column holds NaN or an infinity.

    The check is an expression in the same projection, so it costs no extra
    pass; JSON has no spelling for these values.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            bad = F.isnan(c) | (F.abs(c) == float("inf"))
            out.append(F.when(F.coalesce(bad, F.lit(False)),
                              F.raise_error(F.lit(f"non-finite value in column {field.name}"))
                              .cast(field.dataType))
                       .otherwise(c).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)


def write_json_lines(df: DataFrame, path: str, keep_nulls: bool = True) -> None:
    """JSON records, one per line; nulls kept as JSON null unless ``keep_nulls`` is False."""
    replace_output(df.sparkSession, path,
                   lambda to: df.write.option("ignoreNullFields", "false" if keep_nulls else "true").json(to))


def write_json_document(lines: DataFrame, path: str, opener: str, closer: str,
                        order_col: str, empty: str) -> None:
    """Write one JSON document ``opener item,item,... closer`` as a single text file.

    ``lines`` holds one serialized item per row in column ``json`` and a
    unique order column. Items are serialized in parallel; only the first and
    last order values come back to the driver. The ordered rows are then
    streamed through one writer task, which holds one row at a time, because a
    single document has a single file. ``empty`` is written when there is no item.
    """
    ends = lines.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    spark = lines.sparkSession
    if ends is None or ends["lo"] is None:
        write_text(spark.createDataFrame([(empty,)], "value string").coalesce(1), path)
        return
    key = F.col(order_col)
    value = F.col("json")
    value = F.when(key == F.lit(ends["lo"]), F.concat(F.lit(opener), value)).otherwise(value)
    value = F.when(key == F.lit(ends["hi"]), F.concat(value, F.lit(closer))).otherwise(
        F.concat(value, F.lit(",")))
    write_text(lines.select(key, value.alias("value")).orderBy(key).coalesce(1).select("value"), path)
