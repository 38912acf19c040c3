"""Test canonical row selection in exact deduplication, and that lookups shuffle only IDs."""

from __future__ import annotations

import pytest

from playtally.llm.distinct_texts import deduplicate_texts
from playtally.llm.frames import save_table
from tests.llm.helpers import documents, generate_text, collect_sorted_rows


@pytest.fixture(scope="module")
def texts(cluster_like, tmp_path_factory):
    docs = documents(
        cluster_like, [generate_text(n % 50, 5) for n in range(150)] + [None, ""]
    )
    return deduplicate_texts(
        docs, "doc_id", "text", f"{tmp_path_factory.mktemp('t')}/texts"
    )


def get_exchange_and_sort_nodes(df) -> str:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return "".join(
        node for node in plan.split("\n\n") if ") Exchange" in node or ") Sort" in node
    )


def test_deduplicates_texts_keeping_min_id(texts):
    expected = [(n, 3, generate_text(n, 5)) for n in range(50)] + [(150, 2, None)]
    assert collect_sorted_rows(
        texts.table.select("first_id", "copies", "text")
    ) == sorted(expected, key=repr)
    assert len(texts.table.inputFiles()) <= 7


def test_lookup_and_exclusion_do_not_shuffle_text(texts):
    subset_df = save_table(texts.table.filter("first_id < 10"))
    fetched_df = texts.of(subset_df.select("set_id", "first_id"))
    remaining_df = texts.without(subset_df).all()
    assert collect_sorted_rows(fetched_df.drop("set_id")) == [
        (n, generate_text(n, 5)) for n in range(10)
    ]
    assert {row.text for row in remaining_df.collect()} == {
        "",
        *(generate_text(n, 5) for n in range(10, 50)),
    }
    for df in (fetched_df, remaining_df):
        plan_nodes = get_exchange_and_sort_nodes(df)
        assert "digest#" in plan_nodes and "text#" not in plan_nodes
