"""From raw documents to encoded training text in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run``
writes every stage's result as Parquet to the shared checkpoint folder and
reads it back for the next, so a lost executor never repeats an earlier stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.importance_resampling import resample_documents
from tessera.llm.line_dedup import clean_documents
from tessera.llm.piece_transducer import encode_documents
from tessera.llm.simhash_groups import keep_one_per_group
from tessera.llm.source_mixing import mix_documents
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that importance resampling draws; the rest go."""
    return resample_documents(docs, read_table(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without lines seen earlier in the corpus.  A document goes if it
    lost lines and all it has left are short lines that stand earlier, too: the
    scraps of a copy no longer resemble its original."""
    changed = F.col("removed_lines").isNotNull()
    cleaned = clean_documents(docs).where(~changed | ~F.col("nothing_new"))
    return (cleaned.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources in their target proportions; a document taken twice appears twice."""
    return mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their piece ids."""
    return encode_documents(docs)


STAGES = [
    ("quality_selection", select_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
