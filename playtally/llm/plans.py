"""Plans that apply each operator to a full table in `data_dir` with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import mixing, packing, sharding
from playtally.llm.embedding_dedup import find_near_duplicate_vectors
from playtally.llm.html_extraction import extract_main_text, train_block_classifier
from playtally.llm.jaccard_join import find_near_duplicate_groups
from playtally.llm.language_model import train_language_model
from playtally.llm.tokenizing import read_tokenizer
from playtally.llm.toxicity import ToxicityModel, train_toxicity
from playtally.sources.tables import InputTables, repartition_small_scan

TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048
SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`, which may be any file system URI."""
    return spark.read.parquet(InputTables(spark, data_dir).path(name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning small inputs to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def is_held_out(num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the fold that is held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def train_production_toxicity_model(
    docs: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train the toxicity classifier on three of four folds, holding out one for evaluation."""
    return train_toxicity(docs, labels.filter(~is_held_out(4)))


def plan_production_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with cyclic source weights 3, 1, 2, a 150% word budget and at most two epochs."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, MIX_BUDGET_SHARE, MIX_MAX_EPOCHS)


def pack_production_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences; return each piece with token ids and a checksum."""
    tokenizer = read_tokenizer(TOKENIZER_FILE, tokenizer_dir)
    pieces = packing.pack_documents(
        docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(7)
    scores = train_language_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the `labels` table."""
    docs = read_documents(spark, data_dir)
    model = train_production_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    held_out = is_held_out(4).alias("held_out")
    score = model.score("text").alias("score")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return docs.select("doc_id", held_out, score).withColumn("predicted", predicted)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_production_documents(
        read_documents(spark, data_dir), tokenizer_dir
    ).drop("token_ids")


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard, slot, size and checksum, and its shard after adding one."""
    sharded = sharding.shard_rows(read_table(spark, data_dir, "documents"), num_shards)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
    ).withColumn("grown_shard", sharding.shard_id("doc_id", num_shards + 1))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix uses from each document, with its source's target."""
    return plan_production_mix(read_documents(spark, data_dir)).usage()


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches and group within its label, at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in characters."""
    pages = repartition_small_scan(read_table(spark, data_dir, "pages"), "page_id")
    texts = extract_main_text(pages, train_block_classifier(pages))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
