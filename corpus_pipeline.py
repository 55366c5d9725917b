"""From raw documents to token ids for training, in five stages.

Toxic documents go first, then exact copies and near copies; what is left is mixed to
target weights and encoded. Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bag_minhash, exact_dedup, lexicon, mixing, queries, toxicity
from ledgerline.settings import new_work_folder

# Share of the words left after cleaning that the mix takes.
MIX_SHARE = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network scores below 0.5."""
    score = toxicity.toxicity_score(spark, queries.toxicity_network(spark, docs, folder))
    return docs.filter(score(F.col("text")) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per distinct text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per class of near copies."""
    return bag_minhash.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents chosen so that domains, languages and sources have their target weights; none is used twice."""
    return mixing.mix_sources(docs, queries.mix_levels(), queries.MIX_WEIGHTS, share=MIX_SHARE, seed=17).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    vocabulary = queries.vocabulary()
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    texts = docs.select("doc_id", "source", "lang", "text", digest.alias("text_sha256"))
    # Only the digest goes along to be compared, not a second copy of the text.
    decoded = lexicon.encode_and_decode(texts, vocabulary)
    return decoded.select("doc_id", "source", "lang", "token_ids", F.size("token_ids").alias("n_tokens"),
                          (F.sha2("decoded", 256) == F.col("text_sha256")).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result of the last one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
