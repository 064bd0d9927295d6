"""Value labels from a SAS-style format script.

A script holds blocks such as::

    value i94cntyl
     101 = 'ALBANIA'
     ...
     999 = 'LAST' ;

Each block starts at ``value NAME`` (an optional ``$`` before the name marks
text codes) and ends at the first ``;`` outside quotes.  Entries are
``code = 'label'`` where the code is a bare number or quoted text and ``''``
inside a label stands for one quote.  ``/* ... */`` comments are ignored.

The parse runs as a Spark job over the script's lines: each line is cleaned
and matched on its own, block boundaries are a tiny table with one row per
block, and entries find their block by line-number range.  No line travels
through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import split_field, strip_space, unescape_quotes, unquote

# A comment, or quoted text, which may hold what looks like one.
COMMENT = r"('(?:[^'\n]|'')*')|/\*(?s:.*?)\*/"
# A block's name, and everything up to the semicolon that ends it outside quotes.
BLOCK = r"(?m)^\s*value\s+\$?([A-Za-z_][A-Za-z0-9_]*)((?:'(?:[^']|'')*'|[^';])*+)"
ENTRY = r"('[^']*'|[0-9]+)\s*=\s*('(?:[^']|'')*')"

# Block names of the arrival label script.
COUNTRY_BLOCK = "i94cntyl"
PORT_BLOCK = "i94prtl"
MODE_BLOCK = "i94model"
STATE_BLOCK = "i94addrl"


def read_script_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a script file as ``(line_no, line)`` rows numbered from 1."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("long").alias("line_no"), "line")


def parse_value_labels(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` rows to ``(block, code, label)`` entries, trimmed and unescaped.

    The script is read as one text, since comments and entries can span lines.  It holds the labels of
    a fixed set of codes and does not grow with the data.
    """
    script = lines.agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).line.alias("lines"))
    script = script.select(F.regexp_replace(F.array_join("lines", "\n"), COMMENT, "$1").alias("text"))
    groups = lambda text, pattern, first, second: F.explode(F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias(first),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(2)).alias(second)))
    blocks = script.select(groups("text", BLOCK, "block", "body").alias("b")).select("b.block", "b.body")
    entries = blocks.select("block", groups("body", ENTRY, "code", "label").alias("e"))
    return entries.select(
        "block",
        unquote(F.col("e.code")).alias("code"),
        strip_space(unescape_quotes(F.regexp_replace(F.col("e.label"), r"^'|'$", ""))).alias("label"),
    )


def country_labels(entries: DataFrame) -> DataFrame:
    """Country codes: ``(code int, country)``, invalid-code labels included."""
    return (entries.where(F.col("block") == COUNTRY_BLOCK)
                   .select(F.col("code").try_cast("int").alias("code"), F.col("label").alias("country")))


def port_labels(entries: DataFrame) -> DataFrame:
    """Port codes: ``(abbr_code, city)``, the city being the label before its first comma."""
    return (entries.where(F.col("block") == PORT_BLOCK)
                   .select(F.col("code").alias("abbr_code"),
                           strip_space(split_field(F.col("label"), ",", 0)).alias("city")))


def state_labels(entries: DataFrame) -> DataFrame:
    """State codes: ``(abbr_code, state)``."""
    return (entries.where(F.col("block") == STATE_BLOCK)
                   .select(F.col("code").alias("abbr_code"), F.col("label").alias("state")))


def travel_mode_labels(entries: DataFrame) -> DataFrame:
    """Travel modes: ``(code int, mode)``."""
    return (entries.where(F.col("block") == MODE_BLOCK)
                   .select(F.col("code").try_cast("int").alias("code"), F.col("label").alias("mode")))
