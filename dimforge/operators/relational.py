"""Relational building blocks: projection, filters, joins, keys and dedup.

Per-key choices (first row, last row) are aggregations over ordered structs
rather than windows: an aggregation combines partially before the shuffle, so a
key holding a third of all rows costs no more than any other key, while a
window would send that whole key to one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.text import as_column
from dimforge.session import run_folder

# Columns hold 64-bit positions: the top bits of monotonically_increasing_id are
# the partition index, the low 33 bits the row's place inside the partition.
_ROW_BITS = 33


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def project(df: DataFrame, mapping: Mapping[str, str | Column] | Sequence[str]) -> DataFrame:
    """Select columns, renaming with ``{new_name: source}``."""
    if isinstance(mapping, Mapping):
        return df.select(*[as_column(src).alias(name) for name, src in mapping.items()])
    return df.select(*mapping)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the first ``len(names)`` columns by position; later columns keep their names."""
    if len(names) > len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names, *df.columns[len(names):])


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add a literal column."""
    return df.withColumn(name, F.lit(value))


def order_columns(df: DataFrame, reverse: bool = False) -> DataFrame:
    """Order columns by name (byte order)."""
    return df.select(*sorted(df.columns, reverse=reverse))


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Keep rows where every named column equals its value."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def require_not_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Keep rows in which all listed columns (default: all) are present; NaN is kept."""
    cols = list(cols) if cols is not None else df.columns
    if not cols:
        return df
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def require_non_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose text column is null or ``''``."""
    c = F.col(col)
    return df.where(c.isNotNull() & (c != F.lit("")))


def conform(df: DataFrame, schema: T.StructType | str, lenient: bool = True) -> DataFrame:
    """Cast columns to a declared schema, matched by name, in the schema's order.

    Lenient mode turns values that do not fit into null; strict mode raises.
    Missing columns become typed nulls.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    out = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            c = c.try_cast(field.dataType) if lenient else c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        out.append(c.alias(field.name))
    return df.select(*out)


def join_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], how: str) -> DataFrame:
    """Equi-join on pairs of (left column, right column); null keys never match."""
    cond = None
    for lname, rname in pairs:
        term = left[lname] == right[rname]
        cond = term if cond is None else cond & term
    return left.join(right, cond, how)


def join_inner_multi(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Inner equi-join; unmatched left rows drop and multiple matches repeat."""
    return join_on(left, right, pairs, "inner")


def join_left_multi(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Left equi-join; unmatched left rows keep nulls and multiple matches repeat."""
    return join_on(left, right, pairs, "left")


def first_per_key(df: DataFrame, key, order, last: bool = False) -> DataFrame:
    """Keep the first row (or the last with ``last=True``) of each key by ``order``.

    Computed as ``min``/``max`` of a struct led by the order columns, which
    Spark aggregates partially before the shuffle.  Rows tied on the order are
    broken by the remaining columns, so the choice is deterministic.
    """
    key = _names(key)
    order = _names(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    pick = F.max(packed) if last else F.min(packed)
    picked = df.groupBy(*key).agg(pick.alias("_pick"))
    exprs = []
    for c in df.columns:
        if c in key:
            exprs.append(F.col(c))
        elif c in order:
            exprs.append(F.col(f"_pick.o{order.index(c)}").alias(c))
        else:
            exprs.append(F.col(f"_pick.{c}").alias(c))
    return picked.select(*exprs)


def lookup_first(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
                 order, take: Sequence[str]) -> DataFrame:
    """Left join to at most one right row per key: the first by ``order``.

    ``take`` names the right columns to add; unmatched rows get nulls.
    """
    rkeys = [r for _, r in pairs]
    needed = list(dict.fromkeys([*rkeys, *_names(order), *take]))
    slim = right.select(*needed)
    one = first_per_key(slim, rkeys, order).select(*rkeys, *take)
    renamed = one.select(*[F.col(r).alias(f"_k{i}") for i, r in enumerate(rkeys)], *take)
    cond = None
    for i, (lname, _) in enumerate(pairs):
        term = left[lname] == renamed[f"_k{i}"]
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "left").drop(*[f"_k{i}" for i in range(len(pairs))])


def encode_by_table(df: DataFrame, col: str, codes: DataFrame, label_col: str, code_col: str,
                    out: str | None = None) -> DataFrame:
    """Replace a label by its code from a code table; unknown labels give null.

    Spark broadcasts the code table if its measured size allows.
    """
    out = out or col
    small = codes.select(F.col(label_col).alias("_label"), F.col(code_col).alias("_code"))
    joined = df.join(small, df[col] == small["_label"], "left")
    return joined.drop("_label", col).withColumnRenamed("_code", out)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row dedup; nulls compare equal."""
    return df.distinct()


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the row count."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def count_where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """One row with the count of rows satisfying ``predicate``."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.agg(F.count_if(pred).alias("row_count"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The value domain of one column."""
    return df.select(col).distinct()


def surrogate_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique 64-bit id; values have gaps and differ between runs."""
    return df.withColumn(name, F.monotonically_increasing_id())


def sequence_id(df: DataFrame, order, name: str, start: int = 1,
                partitions: int | None = None, break_ties: bool = True) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ascending ``order``.

    Rows are range-partitioned on the order columns and sorted inside each
    partition, then written to the shared folder so that positions are fixed even if
    executors are lost; the result reads them from there.  Without ``partitions``,
    adaptive execution sizes them.  Each row's number is its place within its partition plus the
    running total of the sizes of earlier partitions; only that per-partition
    count table (one row per partition) is combined in a single task.  Rows that
    tie on ``order`` get consecutive numbers; with ``break_ties`` (the default)
    the remaining columns, nulls first, decide among them, so the numbering is
    repeatable.
    """
    order = _names(order)
    if break_ties:
        order = order + [c for c in df.columns if c not in order]
    spark = df.sparkSession
    ranges = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    path = run_folder(spark, "numbering")
    ranges.sortWithinPartitions(*order).withColumn("_pos", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    pos = spark.read.parquet(path).select(
        "*", F.shiftright("_pos", _ROW_BITS).alias("_part"),
        F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_idx"))
    sizes = pos.groupBy("_part").agg((F.max("_idx") + F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = pos.join(F.broadcast(offsets), "_part")
    cols = [c for c in df.columns]
    return numbered.select(
        (F.col("_offset") + F.col("_idx") + F.lit(start)).cast("long").alias(name), *cols)


def ordered_lookup(df: DataFrame, order, **key) -> DataFrame:
    """One key's rows in ascending clustering order."""
    return filter_equals(df, **key).orderBy(*_names(order))


def preview(df: DataFrame, n: int = 5, order=None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order``."""
    if order is not None:
        df = df.orderBy(*_names(order))
    return df.limit(n)


def union_aligned(*dfs: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Union all by column name; a column missing from an input is null on its rows.

    Output columns are sorted by name.  With ``schema`` every column is cast to
    its declared type first; otherwise a column whose types differ between
    inputs becomes text.
    """
    if not dfs:
        raise ValueError("nothing to union")
    types: dict[str, set] = {}
    for df in dfs:
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType)
    target = {}
    if schema is not None:
        target = {f.name: f.dataType for f in schema.fields}
    for name, seen in types.items():
        if name not in target:
            target[name] = next(iter(seen)) if len(seen) == 1 else T.StringType()
    aligned = []
    for df in dfs:
        aligned.append(df.select(*[F.col(c).cast(target[c]).alias(c) for c in df.columns]))
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.select(*[F.col(c).cast(target[c]).alias(c) for c in sorted(target)])
