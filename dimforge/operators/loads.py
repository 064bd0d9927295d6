"""Sinks and load rules.

Writes replace whole tables or single partitions, append by column position,
or compute a merged table for keyed conflict rules.  Parquet tables have no
row-level update, so every conflict rule is a pure function from (stored
table, batch) to the new table; the caller writes the result to a fresh
location and switches readers to it.  Each rule is deterministic and
idempotent: applying the same batch twice, or the batch cut into ordered
pieces, gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators.relational import first_per_key


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace a Parquet table."""
    df.write.mode("overwrite").parquet(path)
    return path


# Text standing for null in quoted CSV, so that null and the empty text stay apart.
CSV_NULL = "\\N"

# Partition values that a reader would take for null, after any number of backslashes.
_FOLDER_NULL = r"^\\*(__HIVE_DEFAULT_PARTITION__)?$"


def _marked(df: DataFrame, pattern: str, changed, among: Sequence[str] | None = None) -> DataFrame:
    """``df`` with ``changed`` applied to text that matches ``pattern``, in all columns or those in ``among``."""
    text = [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and (among is None or f.name in among)]
    return df.withColumns({c: F.when(F.col(f"`{c}`").rlike(pattern), changed(F.col(f"`{c}`"))).otherwise(F.col(f"`{c}`"))
                           for c in text})


#: Folders that one task writes.
FOLDERS_PER_TASK = 2000


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], replace: str = "all", folders: int = 0) -> str:
    """Write a table partitioned by ``by``, to be read with :func:`read_partitioned`.

    Rows are rebalanced on the partition columns first so that each partition
    folder gets few files; adaptive execution splits a partition value that
    holds a large share of the rows over several tasks.  It goes by size: a table
    of very many small ``folders`` names their number, to have them dealt to enough
    tasks.  ``replace='all'`` replaces the whole table, ``'partitions'`` only the partitions present in
    ``df``.  A folder name cannot tell the empty text from null, so the empty
    text is written as one backslash.
    """
    by = _names(by)
    balanced = _marked(df, _FOLDER_NULL, lambda c: F.concat(F.lit("\\"), c), by)
    tasks = folders // FOLDERS_PER_TASK + 1
    balanced = balanced.repartition(tasks, *by) if tasks > 1 else balanced.hint("rebalance", *by)
    writer = balanced.write.mode("overwrite").partitionBy(*by)
    if tasks > 1:
        # Each task puts its own files in place; otherwise the driver moves every folder at the end.
        writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
    if replace == "partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    elif replace == "all":
        writer = writer.option("partitionOverwriteMode", "static")
    else:
        raise ValueError(f"replace must be 'all' or 'partitions', not {replace!r}")
    writer.parquet(path)
    return path


def read_partitioned(spark: SparkSession, path: str, schema, by: Sequence[str]) -> DataFrame:
    """Read a table written by :func:`write_partitioned` back, columns and types as in ``schema``."""
    written = spark.read.schema(schema).parquet(path)
    names = schema.fieldNames() if isinstance(schema, T.StructType) else T._parse_datatype_string(schema).fieldNames()
    return _marked(written.select(*names), r"^\\+(__HIVE_DEFAULT_PARTITION__)?$",
                   lambda c: F.substring(c, 2, 2**31 - 1), _names(by))


def write_csv_quoted(df: DataFrame, path: str) -> str:
    """CSV part files with a header and every field quoted; quotes inside are doubled.

    Empty text is written as ``""`` and null as ``"\\N"``.  Text that looks like the null mark gets one
    more backslash, and white space at either end stays, so every value survives a round trip.
    """
    (_marked(df, r"^\\+N$", lambda c: F.concat(F.lit("\\"), c)).write.mode("overwrite")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("header", True).option("quoteAll", True).option("escape", '"')
       .option("nullValue", CSV_NULL).option("encoding", "UTF-8")
       .csv(path))
    return path


def read_csv_quoted(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by :func:`write_csv_quoted` back with their types."""
    written = (spark.read.schema(schema)
                    .option("header", True).option("escape", '"').option("multiLine", True)
                    .option("nullValue", CSV_NULL).option("encoding", "UTF-8")
                    .csv(path))
    return _marked(written, r"^\\\\+N$", lambda c: F.substring(c, 2, 2**31 - 1))


def reset_tables(spark: SparkSession, database: str, specs: Mapping[str, str], location: str) -> None:
    """Create the namespace, drop the tables if present and create them empty.

    ``specs`` maps table names to column DDL; each table lives below ``location`` as Parquet, in a
    folder of its own for every reset.  Files of an earlier table thus never show up in the new one.
    """
    location, reset = location.rstrip("/"), uuid.uuid4().hex
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}/{database}'")
    for name, ddl in specs.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({ddl}) USING parquet "
                  f"LOCATION '{location}/{name}/{reset}'")


def load_fact(df: DataFrame, table: str) -> None:
    """Append a query result to a table, matching columns by position."""
    df.write.insertInto(table, overwrite=False)


def load_dimension(df: DataFrame, table: str, truncate: bool = False) -> None:
    """Append a query result, or empty the table first with ``truncate``."""
    df.write.insertInto(table, overwrite=truncate)


def load_staging(df: DataFrame, table: str) -> None:
    """Replace the rows of a staging table."""
    df.write.insertInto(table, overwrite=True)


def insert_if_absent(target: DataFrame, batch: DataFrame, key, order) -> DataFrame:
    """Stored rows win; for new keys the earliest batch row by ``order`` is added."""
    key = _names(key)
    first = first_per_key(batch, key, order).select(*target.columns)
    new = first.join(target.select(*key), key, "left_anti")
    return target.unionByName(new)


def _tagged(target: DataFrame, batch: DataFrame, order: list[str]) -> DataFrame:
    """Stored rows (``_src`` 0) and batch rows (``_src`` 1) with the batch order columns."""
    cols = target.columns
    extra = [o for o in order if o not in cols]
    stored = target.select(F.lit(0).alias("_src"), *[F.lit(None).cast(batch.schema[o].dataType).alias(o)
                                                      for o in extra], *cols)
    incoming = batch.select(F.lit(1).alias("_src"), *[F.col(o) for o in extra], *cols)
    return stored.unionByName(incoming)


def upsert_columns(target: DataFrame, batch: DataFrame, key, update: Sequence[str], order) -> DataFrame:
    """Listed columns take the newest batch value; the others keep the first value seen.

    A stored row counts as seen before every batch row.  Within the batch,
    ``order`` decides first and newest.
    """
    key, order, update = _names(key), _names(order), list(update)
    keep = [c for c in target.columns if c not in key and c not in update]
    rows = _tagged(target, batch, order)
    # The first row: stored before batch (_src ascending), then batch order.
    first = F.min(F.struct(F.col("_src"), *[F.col(o) for o in order], *[F.col(c) for c in keep]))
    # The newest row: batch after stored, then batch order.
    last = F.max(F.struct(F.col("_src"), *[F.col(o) for o in order], *[F.col(c) for c in update]))
    merged = rows.groupBy(*key).agg(first.alias("_f"), last.alias("_l"))
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.col(c))
        elif c in update:
            out.append(F.col(f"_l.{c}").alias(c))
        else:
            out.append(F.col(f"_f.{c}").alias(c))
    return merged.select(*out)


def upsert_rows(target: DataFrame, batch: DataFrame, key, order) -> DataFrame:
    """The last row written for a key wins whole; stored rows lose to any batch row."""
    key, order = _names(key), _names(order)
    rest = [c for c in target.columns if c not in key]
    rows = _tagged(target, batch, order)
    last = F.max(F.struct(F.col("_src"), *[F.col(o) for o in order], *[F.col(c) for c in rest]))
    merged = rows.groupBy(*key).agg(last.alias("_l"))
    return merged.select(*[F.col(c) if c in key else F.col(f"_l.{c}").alias(c) for c in target.columns])


def write_clustered(df: DataFrame, table: str, key, sort, path: str, buckets: int = 8) -> None:
    """Co-locate rows by ``key`` in ``buckets`` buckets, sorted by ``sort`` inside each file.

    The table is registered in the catalog at ``path``; joins and lookups on
    the key can then skip the shuffle and prune buckets.
    """
    (df.write.mode("overwrite")
       .bucketBy(buckets, *_names(key)).sortBy(*_names(sort))
       .option("path", path)
       .saveAsTable(table))
