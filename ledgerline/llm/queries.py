"""The training-data queries: each applies one operator, with production settings, to its whole table.

All take a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (bag_minhash, domain_loss, exact_dedup, hard_negatives, lexicon, mixing, preference_format,
                            repeated_passages, sharding, threshold_search, token_counts, toxicity, turn_repair)
from ledgerline.llm.byte_bpe import Vocabulary
from ledgerline.llm.common import broadcast_if_small, table, text_or_empty

SHARDS = 40
CONTEXT_TOKENS = 1024
NEIGHBOURS = 5
TRAINING_TEXTS = 6000
TOKENIZER_FILE = "byte_bpe_50k.json"

# Content domains by source; sources that aren't listed belong to "forum".
DOMAINS = {"crawl": ["src0"], "reference": [f"src{i}" for i in range(1, 10)]}
MIX_WEIGHTS = {
    "domain": {"crawl": 0.3, "reference": 0.45, "forum": 0.25},
    "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, "*": 0.02},
}


def vocabulary(path: str | None = None) -> Vocabulary:
    """A tokenizer file, by default the one in the folder that TOKENIZER_DIR names."""
    return Vocabulary.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"))


def preferences(turns: DataFrame) -> DataFrame:
    """Prompt and masked completions of every preference pair."""
    return preference_format.format_preferences(turns)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and where it goes when a shard is appended."""
    return sharding.assign_shards(table(spark, folder, "documents"), SHARDS)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The exact number of tokens of every document, and what of it fits into one context."""
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary(), CONTEXT_TOKENS)


def mix_levels() -> dict[str, Column]:
    """The levels of the mixing tree: domain, language, source."""
    domain = F.lit("forum")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mix, and how often each is used, for up to two epochs."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"), mix_levels(), MIX_WEIGHTS, share=0.8, max_epochs=2, seed=17)
    return mixed.select("doc_id", mix_levels()["domain"].alias("domain"), "lang", "source",
                        mixing.count_words().alias("n_words"), "mix_copies")


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    known = vocabulary()
    docs = table(spark, folder, "documents").select("doc_id", text_or_empty("text").alias("text"))
    decoded = lexicon.encode_and_decode(docs, known)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to, and which one stays."""
    return bag_minhash.near_copies(table(spark, folder, "documents"))


def integer_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors scaled to integers (``id``, ``label``, ``vector``), without those that hold a null or no finite number."""
    odd = "exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    return (table(spark, folder, "embeddings").filter(f"NOT {odd}")
            .select(F.col("vec_id").alias("id"), "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector, the five others with the highest inner product after scaling to integers."""
    vectors = integer_vectors(spark, folder)
    found = threshold_search.nearest(vectors, vectors.filter("id % 50 = 0"), NEIGHBOURS)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _learning_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labels to learn from; those of every fifth document, by checksum, are held out."""
    return table(spark, folder, "labels").filter(~held_out())


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer every document is to the documents labelled as good than to the whole corpus."""
    docs = table(spark, folder, "documents")
    good = broadcast_if_small(_learning_rows(spark, folder).filter("quality = 1").select("doc_id").distinct())
    return domain_loss.score_domain(docs, docs.join(good, "doc_id", "left_semi"))


def toxicity_network(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.Network:
    """A network trained on up to TRAINING_TEXTS of the labelled documents that aren't held out."""
    return toxicity.train_on_executor(toxicity.training_sample(docs, _learning_rows(spark, folder), TRAINING_TEXTS))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score_texts(docs, toxicity_network(spark, docs, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation, and its cheapest repair."""
    return turn_repair.repair_report(turns)


def hard_negatives_of(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and each of its five best matches."""
    return hard_negatives.mine_negatives(vectors, vectors.filter("id % 100 = 0"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in an earlier one, in runs of 50 or more, and a digest of the others."""
    kept = repeated_passages.remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
