"""A corpus's distinct texts, stored in a bucketed table so that lookups don't shuffle the texts.

The deduplication shuffle also buckets the texts by digest. Later joins shuffle only the requested
ids to those buckets, however many ids there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.frames import TABLE_OPTIONS, row_digest, row_struct
from playtally.llm.texts import text_or_empty
from playtally.sources.buckets import read_bucketed, write_bucketed
from playtally.sources.tables import get_scan_bytes

_BUCKET_BYTES = 2**24


def text_digest(text_col: str) -> Column:
    """Return the 128-bit MD5 digest of a text column, treating null as empty."""
    return F.unhex(F.md5(text_or_empty(text_col)))


@dataclass(frozen=True)
class DistinctTexts:
    """A `table` of `digest, set_id, copies` and each text's first row: `first_id, text, rest`."""

    table: DataFrame

    def all(self) -> DataFrame:
        """Return `(set_id, text)` for every text."""
        return self.table.select("set_id", text_or_empty("text").alias("text"))

    def at(self, digests: DataFrame, how: str = "inner") -> DataFrame:
        """Join the table to a narrow DataFrame that is unique on `digest`."""
        return self.table.join(digests.hint("shuffle_hash"), "digest", how)

    def of(self, set_ids: DataFrame) -> DataFrame:
        """Add `text` to a narrow DataFrame whose first column holds distinct set ids."""
        id_col = set_ids.columns[0]
        digests = self.table.select(F.col("set_id").alias(id_col), "digest")
        with_digest = set_ids.join(digests, id_col).select(
            "digest", row_struct(set_ids).alias("row")
        )
        return self.at(with_digest).select("row.*", text_or_empty("text").alias("text"))

    def without(self, digests: DataFrame) -> DistinctTexts:
        """Return the texts whose `digest` is not in `digests`."""
        return DistinctTexts(self.at(digests.select("digest"), "left_anti"))


def _bucket_count(docs: DataFrame) -> int:
    """Choose a divisor of the shuffle partition count, so each partition writes to one bucket."""
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_buckets = max(
        spark.sparkContext.defaultParallelism, get_scan_bytes(docs) // _BUCKET_BYTES
    )
    return next(
        (n for n in range(target_buckets, partitions) if partitions % n == 0),
        partitions,
    )


def deduplicate_texts(
    docs: DataFrame, id_col: str, text_col: str, path: str
) -> DistinctTexts:
    """Write each distinct text once to the new directory `path`, with the other columns as `rest`.

    Keeps the row with the smallest `id_col` for each text, nulls last, breaking ties by content.
    Duplicates are aggregated before the shuffle, so a very common text causes no task skew.
    """
    rows = docs.select(
        F.col(id_col).alias("first_id"),
        F.col(text_col).alias("text"),
        row_struct(docs, text_col.lower()).alias("rest"),
    )
    sort_key = F.struct(
        F.isnull("first_id"), "first_id", row_digest("rest"), F.xxhash64("text")
    )
    deduplicated = (
        rows.groupBy(text_digest("text").alias("digest"))
        .agg(
            F.count("*").alias("copies"),
            F.min_by(row_struct(rows), sort_key).alias("first"),
        )
        .select(
            "digest",
            F.monotonically_increasing_id().alias("set_id"),
            "copies",
            "first.*",
        )
    )
    spark = docs.sparkSession
    num_buckets = _bucket_count(docs)
    write_bucketed(
        spark,
        deduplicated.write.options(**TABLE_OPTIONS).bucketBy(num_buckets, "digest"),
        path,
    )
    schema = deduplicated.schema.toNullable()
    return DistinctTexts(read_bucketed(spark, path, schema, "digest", num_buckets))
