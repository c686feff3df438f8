"""Writers: stored tables, quarantine tables, ordered per-group text files, and the payload upsert.

All writers use Spark's file committers, so a failed job leaves no partial
output visible; reruns either replace a table (``overwrite``) or are made
idempotent by keys (the payload ledger, whose current table a checkpointed
stream maintains).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.functions.text import r_text
from genefold.session import fresh_work_path
from genefold.sources.tables import SCHEMAS
from genefold.streaming.payload_ingest import run_ingest


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df`` (its schema is the table's explicit types)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_like(df: DataFrame, path: str) -> DataFrame:
    """The stored table at ``path`` with the columns and types of ``df``."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stored_result(df: DataFrame, name: str, out: str | None = None, order: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet table at ``out`` with ``df``, its files in ``order`` if given, and read it back.

    Without ``out``, every call stores its own table ``name`` under the shared work folder.
    """
    path = out or fresh_work_path(df.sparkSession, name)
    if order:
        write_ordered_table(df, path, order)
    else:
        replace_table(df, path)
    return read_like(df, path)


def save_table(spark: SparkSession, df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Replace the catalog table ``name`` (``database.table`` or ``table``) with ``df`` and return it as stored.

    The database is created when absent (at ``location`` if given, else the
    warehouse folder); the table's columns and types are ``df``'s, so casting
    to the table schema happens in the plan, before the write.
    """
    if "." in name:
        database = name.split(".", 1)[0]
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return spark.table(name)


def drop_tables(spark: SparkSession, names: Sequence[str]) -> None:
    """Drop intermediate catalog tables that exist (missing ones are fine)."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_ordered_table(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Replace a table whose files, read in name order, hold the rows in ``order``.

    Range partitioning samples the keys to balance tasks, so ordered output
    needs no single sorting task.
    """
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def write_text_per_group(lines: DataFrame, path: str, group: str, order: Sequence[str], header: str,
                         line_col: str = "line") -> None:
    """One text file per ``group`` value, in a folder of its own: a header line, then the lines in ``order``.

    The header is a row sorted before every data row of its group.  A group is
    written by one task, so it suits groups of bounded size, such as the
    requested ids of one run.
    """
    data = lines.select(group, F.lit(1).alias("_seq"), *order, line_col)
    heads = lines.select(group).distinct().select(
        group, F.lit(0).alias("_seq"), *[F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in order],
        F.lit(header).alias(line_col),
    )
    keys = [group, "_seq", *order]
    both = data.unionByName(heads)
    (both.repartition(group).sortWithinPartitions(*keys).select(group, line_col)
     .write.mode("overwrite").partitionBy(group).text(path))


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None


def append_to_ledger(spark: SparkSession, incoming: DataFrame, ledger_path: str) -> None:
    """Append payload rows whose ``payload_id`` the ledger does not hold yet (re-deliveries add nothing)."""
    schema = SCHEMAS["raw_payloads"]
    fresh = incoming.select(*[f.split()[0] for f in schema.split(", ")]).dropDuplicates(["payload_id"])
    ledger = _read_or_none(spark, ledger_path, schema)
    if ledger is not None:
        fresh = fresh.join(ledger.select("payload_id"), "payload_id", "left_anti")
    fresh.write.mode("append").parquet(ledger_path)


def merge_current_payloads(spark: SparkSession, incoming: DataFrame, store: str) -> DataFrame:
    """Upsert landed payloads into the current table kept under ``store``, and return that table.

    New rows are appended to ``<store>/ledger`` unless their ``payload_id`` is
    already there.  The ledger is the source of the payload ingest stream
    (``<store>/ingest``), run to completion on each merge: its state holds
    the current winner and version count per key, and its checkpoint records
    which ledger files it has read, so a merge only processes the new rows,
    merging the same input twice changes nothing, and a merge stopped
    half-way is finished by running it again.  Bodies stay in the ledger.
    """
    ledger_path = f"{store}/ledger"
    append_to_ledger(spark, incoming, ledger_path)
    return run_ingest(spark, ledger_path, f"{store}/ingest")


def _quoted(c) -> F.Column:
    return F.concat(F.lit('"'), F.regexp_replace(F.col(c) if isinstance(c, str) else c, '"', '""'), F.lit('"'))


def labeled_csv_lines(wide: DataFrame, label: str, columns: list[str]) -> DataFrame:
    """Lines of an R-style CSV: the quoted row label first, then the values; strings quoted, numbers bare
    in R's text form (``1``, ``1.5``, ``1e+05``), ``TRUE``/``FALSE``, NA for null."""
    cells = [_quoted(label)]
    for c in columns:
        dtype = wide.schema[c].dataType.typeName()
        text = _quoted(c) if dtype == "string" else r_text(c, dtype)
        cells.append(F.coalesce(text, F.lit("NA")))
    return wide.select("*", F.concat_ws(",", *cells).alias("line"))


def labeled_csv_header(columns: list[str]) -> str:
    """The header of an R-style labelled CSV: an empty quoted cell, then the quoted column names."""
    return ",".join(['""'] + ['"' + c.replace('"', '""') + '"' for c in columns])


def delimited_lines(df: DataFrame, columns: list[str], sep: str = " ") -> DataFrame:
    """Values joined by ``sep`` with no header or row labels, as R's ``write.table`` writes a matrix:
    strings quoted, numbers bare in R's text form, NA for null."""
    cells = []
    for c in columns:
        dtype = df.schema[c].dataType.typeName()
        cells.append(F.coalesce(_quoted(c) if dtype == "string" else r_text(c, dtype), F.lit("NA")))
    return df.select("*", F.concat_ws(sep, *cells).alias("line"))
