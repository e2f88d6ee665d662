"""Turn a table of documents into encoded training text, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns documents with the same columns; the last one adds piece ids.

Columns beyond ``doc_id``, ``text``, ``lang`` and ``source`` pass through whatever their
names. Null and empty texts are no reason to drop a document. Rows that repeat a document
are judged alike; the near-duplicate stage keeps one of them. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.mixing import mixed_documents
from sluice.llm.near_duplicates import without_near_duplicates
from sluice.llm.perplexity import accepted_documents, trusted_by_label
from sluice.llm.pieces import piece_model_file, with_piece_ids
from sluice.llm.tables import read_table, stored
from sluice.llm.toxicity import TOXIC_FROM, train_on_labels, with_toxicity


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose perplexity is beyond the limit of their language."""
    return accepted_documents(docs, trusted_by_label(read_table(spark, tables_dir, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a toxic passage."""
    model = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = with_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where(F.col("toxicity") < TOXIC_FROM).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece ids that a model is trained on."""
    return with_piece_ids(docs, piece_model_file())


STAGES = [
    ("text quality", keep_good_text),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
