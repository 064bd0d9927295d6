"""Value-label script parsing on a made-up script with every awkward case."""

from __future__ import annotations

from dimforge.sources import labels

# A small label script invented for this test.
SCRIPT = [
    "/* CODES - numbers; a comment with 'quotes' and a ; inside */",
    "value i94cntyl",
    "101 = 'FIRSTLAND'",
    "  102 =  'INVALID: NOWHERE'",
    "103 = 'O''HARA ISLES'",
    "999 = 'LASTLAND' ;",
    "",
    "value $i94prtl",
    "\t'AAA'\t=\t'PORT ONE, XY   '",
    "\t'BB '\t=\t'Mixed Case, QZ'",
    "\t'CCC'\t=\t'TWO, COMMAS, HERE'",
    "\t'DDD'\t=\t'NOCOMMA'",
    ";",
    "/* MODE */",
    "value i94model",
    "\t1 = 'Air'",
    "\t9 = 'Not reported' ;",
]


def parse(spark):
    lines = spark.createDataFrame([(i + 1, line) for i, line in enumerate(SCRIPT)], "line_no long, line string")
    return labels.parse_value_labels(lines)


def test_blocks_entries_trimmed_and_unescaped(spark):
    got = sorted(tuple(r) for r in parse(spark).collect())
    assert got == sorted([
        ("i94cntyl", "101", "FIRSTLAND"), ("i94cntyl", "102", "INVALID: NOWHERE"),
        ("i94cntyl", "103", "O'HARA ISLES"), ("i94cntyl", "999", "LASTLAND"),
        ("i94prtl", "AAA", "PORT ONE, XY"), ("i94prtl", "BB", "Mixed Case, QZ"),
        ("i94prtl", "CCC", "TWO, COMMAS, HERE"), ("i94prtl", "DDD", "NOCOMMA"),
        ("i94model", "1", "Air"), ("i94model", "9", "Not reported"),
    ])


def test_label_tables(spark):
    entries = parse(spark)
    ports = sorted(tuple(r) for r in labels.port_labels(entries).collect())
    assert ports == [("AAA", "PORT ONE"), ("BB", "Mixed Case"), ("CCC", "TWO"), ("DDD", "NOCOMMA")]
    countries = sorted(tuple(r) for r in labels.country_labels(entries).collect())
    assert countries[0] == (101, "FIRSTLAND") and countries[-1] == (999, "LASTLAND")
    assert sorted(tuple(r) for r in labels.travel_mode_labels(entries).collect()) == [(1, "Air"), (9, "Not reported")]


def test_full_script_block_sizes(spark, data_dir):
    from dimforge.session import read_table
    entries = labels.parse_value_labels(read_table(spark, data_dir, "label_lines"))
    sizes = {r["block"]: r["count"] for r in entries.groupBy("block").count().collect()}
    assert sizes == {"i94cntyl": 289, "i94prtl": 660, "i94model": 4, "i94addrl": 55}


def test_comments_and_entries_that_span_lines(spark):
    script = ["value a 1 = 'ONE' /* first line; it's", "2 = 'NOT AN ENTRY'; */ 3 =", "  'THREE; /* kept */'", "4 = 'FOUR'; 5 = 'OUTSIDE'",
              "value $b", "'X'", "='EX'", ";"]
    lines = spark.createDataFrame([(i + 1, line) for i, line in enumerate(script)], "line_no long, line string").repartition(3)
    got = sorted(map(tuple, labels.parse_value_labels(lines).collect()))
    assert got == [("a", "1", "ONE"), ("a", "3", "THREE; /* kept */"), ("a", "4", "FOUR"), ("b", "X", "EX")]
