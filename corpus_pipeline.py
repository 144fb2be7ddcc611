"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)``, works on every document that the stage before it has kept,
and returns what it keeps with the columns of ``documents``. The last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.llm.decontamination import find_passages
from oenolab.llm.fuzzy_lines import drop_repeated_lines
from oenolab.llm.inputs import stored, tokenizer_file
from oenolab.llm.packing import pack_documents
from oenolab.llm.quality import KEEP_SCORE, fit_quality_model, score_quality
from oenolab.llm.similar_documents import group_similar
from oenolab.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is unlikely to be good, as learned from the labelled ones."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= KEEP_SCORE).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops repeated lines, and documents that held nothing else. ``n_chars`` follows the text."""
    found = drop_repeated_lines(docs).where("n_dropped = 0 OR trim(text) <> ''")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones."""
    kept = group_similar(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return find_passages(docs, read_table(spark, sf_dir, "benchmark")).where(F.size("passages") == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), spaced=False)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``. Each result is written to shared storage and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
