"""From raw documents to packed training sequences, one written stage after the other.

    python -c "import corpus_pipeline as p; from dimforge.session import build_session; \
p.run(build_session(), '/data/tables').write.parquet('/data/packed')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.contamination import find_items
from dimforge.llm.jobs import tokenizer_definition
from dimforge.llm.language import UNDETERMINED, fit, with_language
from dimforge.llm.near_duplicates import near_duplicates
from dimforge.llm.packing import pack
from dimforge.llm.personal_data import all_spans, find_personal_data, redacted
from dimforge.session import read_table, run_folder

#: A document whose likeliest language has less than this probability has no language.
LEAST_SCORE = 0.35


def _beside(docs: DataFrame) -> DataFrame:
    """The text next to the whole row, so that no column of the row can clash with a result."""
    return docs.select("text", F.struct("*").alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text or letters, and those that fit none of the labelled languages."""
    if docs.where(F.col("lang").isNotNull()).isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = with_language(_beside(docs), fit(docs, F.lit(True)))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of every group of near duplicates, and one row of those that repeat."""
    name = F.struct("doc_id", F.xxhash64("text").alias("version"))
    named = docs.select(F.struct("*").alias("row"), name.alias("name"))
    found = near_duplicates(docs.select("text", name.alias("name")), run_folder(spark, "near_duplicates"), doc_id="name")
    kept = (found.where("id <=> component_id").groupBy(F.col("id").alias("kept")).agg(F.count("*").alias("rows")))
    rows = named.join(kept, named.name.eqNullSafe(kept.kept))
    repeated = rows.where("rows > 1").groupBy("name").agg(F.first("row").alias("row"))
    return rows.where("rows = 1").select("row.*").union(repeated.select("row.*"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = find_items(_beside(docs), read_table(spark, data_dir, "benchmark"), window=10)
    return found.where("n_hit = 0").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in place of the data itself."""
    found = find_personal_data(_beside(docs), run_folder(spark, "personal_data"))
    found = found.select("row", redacted(F.col("text"), all_spans("base_spans", "more_spans")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the tokens of all documents out in sequences of at most 1024."""
    return pack(docs, tokenizer_definition(), run_folder(spark, "packing"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written to the shared folder and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
