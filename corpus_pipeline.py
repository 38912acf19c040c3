"""Four-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

TABLES contains `documents.parquet` and `labels.parquet`. Each stage is checkpointed to shared
storage as Parquet, so losing an executor only recomputes part of one stage. All stages but the last
return unmodified input rows with all their columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playtally.llm import plans
from playtally.llm.frames import save_table, working_tables
from playtally.llm.jaccard_join import drop_near_duplicates
from playtally.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and keep rows scoring below the threshold.

    Null and empty texts get the lowest score. Duplicate rows are either all kept or all dropped.
    """
    model = plans.train_production_toxicity_model(
        docs, plans.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score("text") < plans.TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Identical rows collapse to one. Texts without words never count as duplicates and are all kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle whole documents to match the source weights, using each at most twice.

    A null source is treated as a separate source, and a null text counts as zero words.
    """
    return plans.plan_production_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Null or empty text yields only EOS."""
    return plans.pack_production_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the sequence segments with their ids."""
    docs = plans.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with working_tables(spark) as save:
        for _, stage in upstream_stages:
            docs = save(stage(spark, docs, sf_dir))
        return save_table(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
