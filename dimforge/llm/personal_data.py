"""Personal data in whole texts: fixed formats first, then identifiers that stand where such data stands.

E-mail addresses, IP addresses, card and phone numbers are found by their format.  They and long
hexadecimal keys are the seeds.  The words before a seed are a lexical pattern.  Patterns and the
values they precede form a graph that is scored in rounds: a pattern is trusted if most of its
distinct values are known, and the values of trusted patterns become known.  What a trusted pattern
precedes is personal data too, whatever its format.

Everything here is a column expression or a join; no Python runs in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Formats in order.  Possessive quantifiers and the look-behind match what the plain pattern in the
#: comment matches, without trying every place inside a long run.
FORMATS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Values that a pattern can reveal: eight or more letters, digits, - or _, with a digit among them.
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
#: Identifiers that are seeds themselves, as kind "secret".
KEY = r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]{32,}$"
#: A trusted pattern has this many known values, and they are this part of all its values.
SUPPORT, TRUST = 5, 0.8
ROUNDS = 3
#: Matches whose positions are summed up together.
BLOCK = 128

SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string,before:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of every block of consecutive items."""
    numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int"))
    return F.transform(numbers, lambda i: use(F.slice(items, i * BLOCK + 1, BLOCK)))


def _matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """All matches of a pattern with their code point positions and the text just before them.

    Each step of an ``aggregate`` copies what it has so far.  Positions are therefore summed up within blocks
    of matches, then over the blocks.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    nothing = F.lit(0).cast("bigint").alias("at")

    def add(done: Column, pair: Column) -> Column:
        start = done.at + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        found = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                         pair["value"].alias("value"), F.right(pair["gap"], F.lit(40)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(done.spans, found).alias("spans"))

    def summed(pairs: Column) -> Column:
        return _blocks(pairs, lambda block: F.aggregate(block, F.struct(nothing, F.array().cast(SPAN).alias("spans")), add))

    def moved(blocks: Column) -> Column:
        begins = F.aggregate(blocks, F.struct(nothing, F.array().cast("array<bigint>").alias("all")), lambda done, block: F.struct(
            (done.at + block.at).alias("at"), F.array_append(done["all"], done.at).alias("all")), lambda done: done["all"])
        return F.flatten(F.zip_with(blocks, begins, lambda block, begin: F.transform(block.spans, lambda s: F.struct(
            (s.start + begin).alias("start"), s["rank"].alias("rank"), (s.end + begin).alias("end"), s.kind.alias("kind"),
            s.value.alias("value"), s.before.alias("before")))))

    pairs = F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap"))
    return _with(_with(pairs, summed), moved)


def _outside(others: Column, spans: Column) -> Column:
    """Those of ``others`` that overlap none of ``spans``."""
    meets = lambda one, other: (one.start < other.end) & (other.start < one.end)
    blocks = _with(spans, lambda all_: _blocks(all_, lambda block: F.struct(
        F.array_min(block.start).alias("start"), F.array_max(block.end).alias("end"), block.alias("spans"))))
    return _with(blocks, lambda found: F.filter(others, lambda o: ~F.exists(
        found, lambda block: F.coalesce(meets(block, o), F.lit(False)) & F.exists(block.spans, lambda span: meets(span, o)))))


def _luhn(digits: Column) -> Column:
    """The check digit rule: every second digit from the right counts twice, less 9 if above 9."""
    each = F.split(F.reverse(digits), "")
    total = F.aggregate(
        F.transform(each, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                    .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    if kind == "ip":
        return value.rlike(r"^0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(\.0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})){3}$")
    if kind == "card":
        return F.when(size.between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return size.between(10, 15)
    return F.lit(True)


def formatted(text: Column) -> Column:
    """Spans of the fixed formats, by start and then kind in the order of ``FORMATS``."""
    none = F.array().cast(SPAN)
    needs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    found = []
    for rank, (kind, pattern) in enumerate(FORMATS.items()):
        spans = F.filter(_matches(text, pattern, kind, rank), lambda s: _valid(kind, s.value))
        found.append(F.when(needs.get(kind, text.rlike("[0-9][ .-]?[0-9]")), spans).otherwise(none))
    return F.array_sort(F.concat(*found))


def _pattern(before: Column) -> Column:
    """The last word before a value with the signs after it, or null if there is none."""
    found = F.regexp_extract(F.lower(before), r"([\p{L}_]+)([^\p{L}\p{N}]*)$", 0)
    return F.when(found != "", F.regexp_replace(found, r"\s+", " "))


def find_personal_data(docs: DataFrame, folder: str, *, text: str = "text", support: int = SUPPORT,
                       trust: float = TRUST, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``base_spans``, those of the fixed formats, and ``more_spans``, those that patterns reveal.

    A span has ``start`` and ``end`` in code points, ``kind`` and ``value``.  Spans of one format never
    overlap; those of two can.  A revealed span lies outside all others and has the kind of its pattern.
    Null and empty texts have no spans.  Repeated rows each keep theirs.  Input columns of these names
    are replaced.  Tables of the run are written to ``folder``, which must be new and shared by the cluster.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("base_spans", "more_spans", "_row", "_others")]
    value = F.coalesce(F.col(text), F.lit(""))
    others = F.when(value.rlike("[0-9]"), _matches(value, IDENTIFIER, "", 9)).otherwise(F.array().cast(SPAN))
    found = docs.select(*kept, formatted(value).alias("base_spans"), others.alias("_others"))
    found = found.withColumn("_others", _outside(F.col("_others"), F.col("base_spans"))).withColumn("_row", F.monotonically_increasing_id())
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    places = (found.where("size(base_spans) + size(_others) > 0")
                   .select("_row", F.explode(F.concat("base_spans", "_others")).alias("span"))
                   .select("_row", "span", _pattern(F.col("span.before")).alias("pattern"), F.col("span.value").alias("value"),
                           F.when(F.col("span.kind") != "", F.col("span.kind"))
                            .when(F.col("span.value").rlike(KEY), F.lit("secret")).alias("kind"))
                   .where("pattern is not null"))
    edges = places.groupBy("pattern", "value").agg(F.max("kind").alias("kind"))
    edges.write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    known = edges.where("kind is not null").groupBy("value").agg(F.max("kind").alias("kind"))
    for step in range(rounds):
        scored = (edges.drop("kind").join(known, "value", "left").groupBy("pattern", "kind").agg(F.count("*").alias("values"))
                       .groupBy("pattern").agg(F.sum("values").alias("all"),
                                               F.max(F.when(F.col("kind").isNotNull(), F.struct("values", "kind"))).alias("top"))
                       .where((F.col("top.values") >= support) & (F.col("top.values") >= trust * F.col("all"))))
        scored.select("pattern", "top.kind").write.parquet(f"{folder}/patterns-{step}")
        patterns = spark.read.parquet(f"{folder}/patterns-{step}")
        reached = edges.drop("kind").join(patterns, "pattern").select("value", "kind")
        known = known.union(reached).groupBy("value").agg(F.max("kind").alias("kind"))

    revealed = (places.where("span.kind = ''").drop("kind").join(patterns, "pattern")
                      .select("_row", F.struct("span.start", "span.rank", "span.end", F.col("kind"), "span.value", "span.before").alias("span"))
                      .groupBy("_row").agg(F.array_sort(F.collect_list("span")).alias("more_spans")))
    return (found.join(revealed, "_row", "left")
                 .select(*kept, "base_spans", F.coalesce("more_spans", F.array().cast(SPAN)).alias("more_spans")))


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def redacted(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` in place of every span; spans that overlap become one.  Spans come in the order of their starts."""
    part = lambda whole, begin, end: F.substring(whole, (begin + 1).cast("int"), (end - begin).cast("int"))
    zero = F.lit(0).cast("bigint")

    def replaced(own: Column, begin: Column, block: Column) -> Column:
        """A block's spans, in ``own``, the text from ``begin`` to where the block ends."""
        def add(done: Column, span: Column) -> Column:
            piece = F.concat(part(own, done.at - begin, span.start - begin), F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.struct(F.greatest(done.at, span.end).alias("at"),
                            F.when(span.start >= done.at, F.concat(done.text, piece)).otherwise(done.text).alias("text"))
        return F.aggregate(block, F.struct(begin.alias("at"), F.lit("").alias("text")), add, lambda done: done.text)

    def joined(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda block: F.array_max(block.end))
        reached = F.aggregate(ends, F.array(zero), lambda done, end: F.array_append(done, F.greatest(F.element_at(done, -1), end)))
        texts = lambda begins: F.zip_with(blocks, F.slice(begins, 1, F.size(blocks)), lambda block, begin: _with(
            part(text, begin, F.greatest(begin, F.array_max(block.end))), lambda own: replaced(own, begin, block)))
        rest = lambda begins: part(text, F.element_at(begins, -1), F.length(text))
        return _with(reached, lambda begins: F.concat(F.array_join(texts(begins), ""), rest(begins)))

    return F.when(F.size(spans) > 0, _with(_with(spans, lambda all_: _blocks(all_, lambda block: block)), joined)).otherwise(text)


def all_spans(*columns: str) -> Column:
    """Spans of several columns in the order of their starts."""
    return F.array_sort(reduce(F.concat, map(F.col, columns)))
