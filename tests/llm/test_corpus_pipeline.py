"""Test the four stages on a synthetic corpus with toxic text, duplicates and edge cases."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from playtally.llm.frames import working_tables
from playtally.sources.filesystem import HadoopFiles
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC, COPIES = range(100, 130), range(130, 150)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = [generate_text(n, 60) for n in range(100)]
    texts += [f"{generate_text(n, 60)} you blockhead" for n in TOXIC]
    texts += [texts[n % 4] + " again" * (n % 3) for n in COPIES]
    rows = [(n, text, "en", f"s{n % 3}", None) for n, text in enumerate(texts)]
    rows += [
        (200 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[5], (None, generate_text(999, 40_000), "en", "s0", 1)]
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n in TOXIC)) for n in range(120)] + [(None, 1), (3, None)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    docs = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.schema == input_df.schema and set(collect_sorted_rows(docs)) <= set(
            collect_sorted_rows(input_df)
        )
        id_counts.append(Counter(row.doc_id for row in docs.collect()))
    original, non_toxic, deduplicated, mixed = id_counts
    assert original - non_toxic == Counter(TOXIC)
    assert non_toxic - deduplicated == Counter([*COPIES, 5])
    assert set(mixed) <= set(deduplicated) and max(mixed.values()) == 2

    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == mixed


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus_dir, name, stage):
    assert (
        collect_sorted_rows(
            stage(spark, spark.createDataFrame([], DOCS_SCHEMA), corpus_dir)
        )
        == []
    )


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as save:
        table_dir = save(spark.range(3)).inputFiles()[0].rpartition("/")[0]
        assert HadoopFiles(spark).is_folder(table_dir)
    assert not HadoopFiles(spark).is_folder(table_dir)
