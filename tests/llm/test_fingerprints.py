"""Test phrase parsing against a scalar reference, local consistency and fingerprint similarity."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    parse_phrases,
    extract_phrases,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)

TEXTS = st.lists(
    st.binary(max_size=60) | st.text("ab", max_size=200).map(str.encode), max_size=6
)


def get_fingerprinted_spans(texts, text_index=0, min_bytes=0):
    return [
        (level_index, *map(int, phrase))
        for level_index, level in enumerate(parse_phrases(texts, min_bytes))
        for owner_index, *phrase in zip(
            level.owners, level.starts, level.lengths, level.names
        )
        if owner_index == text_index
    ]


def reference_first_boundaries(text):
    runs = [n for n in range(len(text)) if n == 0 or text[n] != text[n - 1]]
    colours = [text[n] for n in runs]
    for _ in range(3):
        bits = [0] + [
            ((a ^ b) & -(a ^ b)).bit_length() - 1 for a, b in zip(colours, colours[1:])
        ]
        colours = [2 * bit + (colour >> bit & 1) for bit, colour in zip(bits, colours)]
    assert max(colours, default=0) < 6
    interior = range(1, len(runs) - 1)
    return runs[:1] + [
        runs[n] for n in interior if colours[n - 1] < colours[n] > colours[n + 1]
    ]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_texts_are_parsed_independently_and_covered_at_every_level(texts):
    for text_index, text in enumerate(texts):
        spans = get_fingerprinted_spans(texts, text_index)
        assert spans == get_fingerprinted_spans([text])
        assert [
            start for level, start, *_ in spans if level == 0
        ] == reference_first_boundaries(text)
        for level in {span[0] for span in spans}:
            assert sum(span[2] for span in spans if span[0] == level) == len(text)


@pytest.mark.parametrize("offset", [1, 2, 7, 64, 1001])
def test_interior_phrases_are_shift_invariant(offset):
    passage = generate_text(0, 2000).encode()
    shifted_spans = get_fingerprinted_spans(
        [generate_text(1, 300).encode()[:offset] + passage + b"and more"]
    )
    shifted_spans = {
        (level, start - offset, *rest) for level, start, *rest in shifted_spans
    }
    original_spans = get_fingerprinted_spans([passage])
    for level in range(original_spans[-1][0]):
        assert (
            sum(
                span[0] == level and span not in shifted_spans
                for span in original_spans
            )
            <= 8
        )


def test_similarity_approximates_phrase_jaccard(spark):
    text = generate_text(0, 3000)
    variants = [
        text,
        "A new start. " + text,
        text[:8000] + generate_text(1, 1600),
        generate_text(2, 3000),
    ]
    df = spark.createDataFrame(
        [(text, variant) for variant in variants], ["one", "other"]
    )
    scores = [
        row[0]
        for row in df.select(
            fingerprint_similarity(*map(fingerprint, df.columns))
        ).collect()
    ]
    hashes = [
        {span[3] for span in get_fingerprinted_spans([t.encode()], min_bytes=12)}
        for t in variants
    ]
    assert scores == pytest.approx(
        [len(hashes[0] & h) / len(hashes[0] | h) for h in hashes], abs=0.1
    )
    assert (
        scores[0] == 1
        and scores[1] > 0.95
        and 0.2 < scores[2] < 0.45
        and scores[3] < 0.02
    )


def test_only_equal_texts_have_equal_fingerprints(spark):
    long_text = generate_text(0, 400_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "x" * 5001, long_text, long_text + "!"]
    docs = (
        documents(spark, texts).repartition(4).withColumn("print", fingerprint("text"))
    )
    rows = docs.select(
        "text", "print", fingerprint_similarity("print", "print")
    ).collect()
    assert len({(text or "", fp) for text, fp, _ in rows}) == len(
        {t or "" for t in texts}
    )
    assert len({fp for _, fp, _ in rows}) == len({t or "" for t in texts})
    assert {row[2] for row in rows} == {1.0}


def test_extract_phrases_locates_shared_passage(spark):
    texts = [
        f"{generate_text(1, 30)} {generate_text(0, 400)}",
        f"{generate_text(0, 400)} {generate_text(2, 90)}",
        None,
        "",
    ]
    phrases = extract_phrases(
        with_clashing_columns(documents(spark, texts)), min_bytes=100
    ).collect()
    texts_by_hash = {}
    for row in phrases:
        texts_by_hash.setdefault(row.name, []).append(
            texts[row.doc_id][row.start :][: row.length]
        )
    assert all(len(set(occurrences)) == 1 for occurrences in texts_by_hash.values())
    assert sum(len(occurrences) == 2 for occurrences in texts_by_hash.values()) > 5
    assert collect_sorted_rows(extract_phrases(documents(spark, []))) == []
