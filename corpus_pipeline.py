"""From raw documents to training batches, in five stages.

Toxic documents go, one document of each group of similar texts stays,
documents with benchmark passages go, personal data is replaced, and what is
left is packed into batches. Every stage's result is written before the next
one reads it, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm import decontamination, packing, personal_data, similar_texts, toxicity
from fxspark.llm.tables import keep, read_table

#: Stands for a column of the documents that is itself named score.
OWN_SCORE = "_score_of_document"


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the model trained on the folder's labels does not reject."""
    own = docs.withColumnsRenamed({"score": OWN_SCORE})
    scored = toxicity.score_texts(own, toxicity.trained_model(spark, tables_dir))
    kept = scored.where(F.col("score") < toxicity.REJECT).drop("score")
    return kept.withColumnsRenamed({OWN_SCORE: "score"}).select(docs.columns)


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least doc_id of every class of similar texts, once.

    Rows without a doc_id all stay.
    """
    classes = similar_texts.similar_texts(docs).where("doc_id is not null").groupBy("doc_id")
    rows = classes.agg(F.min("class_id").alias("class_id"), F.count("*").alias("n_rows"))
    known = keep(rows.where("doc_id <> class_id or n_rows > 1"), "copies")
    repeated = docs.join(known.where("doc_id = class_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(known, "doc_id", "left_anti").union(repeated)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no window of any benchmark item."""
    found = decontamination.find_benchmark(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.where(F.size("items") > 0))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data in their texts."""
    changed = personal_data.replace_in_documents(docs, personal_data.session_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def in_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' sequences with their length bucket, batch and slot."""
    return packing.pack(docs, "doc_id", packing.piece_count(F.col("text")))


STAGES = [
    ("toxicity", without_toxic),
    ("similar texts", one_of_each_text),
    ("benchmark passages", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", in_batches),
]


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    ids = keep(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the batches."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
