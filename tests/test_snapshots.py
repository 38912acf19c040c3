"""Tests for file validation and counter parsing. All corrupted inputs are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtally.functions.json_arrays import ELEMENTS_PER_CHUNK
from playtally.functions.json_values import json_fingerprint, allow_duplicate_json_keys
from playtally.model import SECTIONS
from playtally.operators.names import parse_cache_entries, get_cached_names
from playtally.operators.snapshots import parse_documents, parse_snapshots
from playtally.session import materialize
from tests.by_hand import parse_stat_file, json_equal
from tests.compare import rows_of
from tests.samples import NOW, make_stats_json, make_df, make_stat_file


def parse_bodies(spark, bodies, **options):
    files = make_df(
        spark,
        "stat_files",
        [make_stat_file(n, "p", 0, body) for n, body in enumerate(bodies)],
    )
    rows = parse_snapshots(files, **options).orderBy("file_id").collect()
    return [
        (row.status, {s: row[s] for s in SECTIONS if row[s] is not None})
        for row in rows
    ]


def mined(members: str) -> str:
    return '{"stats":{"game:mined":{' + members + "}}}"


def test_assigns_validation_statuses(spark):
    cases = {
        "malformed": [None, "", " ", "{", "{} x", "{}{}", "{},{}", "{}]", "{'a':1}"]
        + ["\N{BYTE ORDER MARK}{}"]
        + [
            '{"a":NaN}',
            '{"a":-Infinity}',
            '{"a":01}',
            '{"a":1,}',
            '{"a":"\t"}',
            "/**/{}",
        ]
        + [
            mined("") + suffix
            for suffix in (",{}", "]}", '],"items":[' + mined(""), "\x00")
        ],
        "bad_shape": [
            "[]",
            "null",
            "1",
            '"x"',
            '{"stats":null}',
            '{"stats":[]}',
            '{"stats":""}',
        ]
        + ['{"stats":{},"stats":1}', f"[{mined('')}]"],
        "out_of_range": [
            mined(f'"a":{v}') for v in (-1, 2**63, "1e30", "1e400", '"-1"', "-1.5")
        ]
        + [mined(f'"a":"{10**40}"'), mined(f'"{"é" * 97}":1'), mined('"a":1,"a":-1')],
        "valid": ["{}", ' \n{"stats":{}}\t\r', '{"Stats":1}', '{"stats":1,"stats":{}}']
        + [
            mined(f'"{"💎" * 96}":{2**63 - 1}'),
            mined(f'"{"k" * 97}":null'),
            mined('"a":-1,"a":1'),
        ]
        + [
            make_stats_json(tamed={"a": -1}),
            make_stats_json(mined=[-1]),
            '{"seal":"x","unread":1,"stats":{}}',
        ],
    }
    expected = [(body, status) for status, bodies in cases.items() for body in bodies]
    actual = parse_bodies(spark, [body for body, _ in expected])
    assert [
        (body, status) for (body, _), (status, _) in zip(expected, actual)
    ] == expected


def test_documents_at_parser_limits_get_correct_status(spark):
    nested_json = '[{"a":' * 900 + "1" + "}]" * 900
    valid_result = ("valid", {"mined": {"a": 1}})
    cases = {
        mined('"a":' + "9" * 1001): ("out_of_range", {}),
        mined(f'"{"k" * 50_001}":1'): ("out_of_range", {}),
        mined('"a":9.223372036854775808e18'): ("out_of_range", {}),
        mined('"a":9.223372036854775807e18'): ("valid", {"mined": {"a": 2**63 - 1}}),
        mined('"a":1.' + "9" * 1001): valid_result,
        mined(f'"a":1,"b":{nested_json}'): valid_result,
        mined(f'"a":1,"{"k" * 50_001}":1,"\\u006b{"k" * 50_000}":null'): valid_result,
        nested_json: ("bad_shape", {}),
        mined(f'"b":{nested_json.replace("1}]", "1]}")}'): ("malformed", {}),
        mined(f'"b":{nested_json}') + "]": ("malformed", {}),
        mined('"a":0' + "9" * 1001): ("malformed", {}),
        mined('"a":1e2') + '"': ("malformed", {}),
    }
    assert parse_bodies(spark, cases) == list(cases.values())


def test_coerces_values_and_drops_only_unconvertible_entries(spark):
    convertible = {
        "0": 0,
        "3.9": 3,
        "-0.5": 0,
        "1e3": 1000,
        "true": 1,
        "false": 0,
        '"12"': 12,
    }
    convertible |= {
        '" 7\\n"': 7,
        '"+4"': 4,
        '"-0"': 0,
        '"1_000"': 1000,
        '"007"': 7,
        '"\\u00a05"': 5,
    }
    convertible |= {f"{2**53 + 1}.5": 2**53 + 1}
    unconvertible = [
        "null",
        "[1]",
        '{"n":1}',
        '""',
        '"3.9"',
        '"1e3"',
        '"true"',
        '"1__0"',
        '"_1"',
        '"٣"',
    ]
    unconvertible += ['"\\u00015"', '"+ 1"', '"0x1f"']
    actual = parse_bodies(
        spark, [mined(f'"a":{value},"b":2') for value in [*convertible, *unconvertible]]
    )
    expected = [{"a": number, "b": 2} for number in convertible.values()] + [
        {"b": 2}
    ] * len(unconvertible)
    assert actual == [("valid", {"mined": counters}) for counters in expected]


def test_duplicate_json_keys_use_last_value_at_every_level(spark):
    bodies = [
        mined('"a":1,"b":5,"\\u0061":2'),
        mined('"a":1,"a":null'),
        '{"stats":{"game:mined":{"a":1},"game:mined":{"b":2}}}',
        '{"stats":{"game:mined":{"a":1},"game:mined":null}}',
        '{"stats":{"game:mined":{"a":1}},"stats":{"game:used":{"a":3}}}',
    ]
    assert [sections for _, sections in parse_bodies(spark, bodies)] == [
        {"mined": {"a": 2, "b": 5}},
        {},
        {"mined": {"b": 2}},
        {},
        {"used": {"a": 3}},
    ]


@pytest.mark.parametrize("namespace", ["my.mod:", ""])
def test_namespace_is_configurable(spark, namespace):
    bodies = [
        json.dumps(
            {"stats": {f"{namespace}mined": {"a": value}, "game:used": {"a": 1}}}
        )
        for value in (4, "4")
    ]
    assert (
        parse_bodies(spark, bodies, namespace=namespace)
        == [("valid", {"mined": {"a": 4}})] * 2
    )


def test_invalid_utf8_is_malformed(spark):
    body = F.lit(b'{"stats":{},"note":"\xff"}').cast("string").alias("body")
    documents = spark.range(1).select(F.lit("p").alias("uuid"), body)
    assert parse_documents(documents).first().status == "malformed"


def test_unpaired_surrogates_are_replaced_with_question_marks(spark):
    body = mined(r'"\ud800":1,"\uDC00":2,"\\ud800":4,' + json.dumps("💎") + ":3")
    assert parse_bodies(spark, [body]) == [
        ("valid", {"mined": {"?": 2, "💎": 3, "\\ud800": 4}})
    ]


def _json_object_strategy(keys, values):
    members = st.lists(st.tuples(st.sampled_from(keys), values), max_size=3)
    return members.map(
        lambda pairs: "{" + ",".join(f'"{k}": {v}' for k, v in pairs) + "}"
    )


_VALUES = st.sampled_from('0 7 7 7 -3 2.5 1E2 "8" null true [] {}'.split())
_SECTION = _json_object_strategy(["a", "b", "\\u0062", "k" * 97], _VALUES)
_STATS = _json_object_strategy(
    ["game:mined", "game:used", "game:x"], _SECTION | _SECTION | _VALUES
)
_DOCUMENT = _json_object_strategy(
    ["stats", "stats", "format"], _STATS | _STATS | _VALUES
)
_CORRUPTED_DOCUMENT = st.builds(
    lambda text, offset, length, replacement: text[:offset]
    + replacement
    + text[offset + length :],
    _DOCUMENT,
    st.integers(0, 80),
    st.integers(0, 2),
    st.sampled_from(["", ",", "}", "]", '"', " ", "\\", "0"]),
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_DOCUMENT | _CORRUPTED_DOCUMENT, min_size=60, max_size=60))
def test_parser_matches_python_json_reference(spark, bodies):
    assert parse_bodies(spark, bodies) == [
        parse_stat_file("p.json", body) for body in bodies
    ]


def test_fingerprints_match_iff_json_values_are_equal(spark):
    allow_duplicate_json_keys(spark)
    values = [
        "1",
        "1.0",
        "10e-1",
        "0.1E+1",
        "true",
        '"1"',
        '"1e3"',
        '"1000"',
        "1e3",
        "1000.00",
    ]
    values += [
        "0",
        "-0.0",
        "-0e5",
        "1.5e10",
        "15000000000",
        "1e-7",
        "0.0000001",
        "-1",
        "-1e0",
    ]
    values += [
        '"é/"',
        '"\\u00e9\\/"',
        "[1,2]",
        "[2,1]",
        '{"a":1,"b":2}',
        '{ "b":2,"a":0,"a":1 }',
    ]
    values += [
        "null",
        "2e23",
        str(2 * 10**23),
        str(2 * 10**23 + 1),
        '"\\"1e3"',
        '"\\"1000"',
    ]
    documents = spark.createDataFrame(
        [(f'{{"x":{value}}}',) for value in values], "text string"
    )
    fingerprints = dict(
        documents.select("text", json_fingerprint(F.col("text"))).collect()
    )
    for text, digest in fingerprints.items():
        expected = [other for other in fingerprints if json_equal(other, text)]
        assert [
            other for other in fingerprints if fingerprints[other] == digest
        ] == expected


def test_cache_entries_preserve_positions_and_deduplicate_to_last_entry(spark):
    body = """[{"uuid":"a","name":"x"}, 5, {"uuid":"a"}, {"uuid":7,"name":"x"}, ["uuid","name"],
        {"uuid":"z","uuid":"a","name":"\\u00e9 "}, {"uuid":"b","name":"z"},
        {"uuid":"b","name":null}, {"uuid":"A","name":12}]"""
    invalid_bodies = [None, "", "{}", f"{body} x", body[:-1]]
    caches = make_df(
        spark,
        "name_caches",
        [(n, NOW, text) for n, text in enumerate([body, *invalid_bodies])],
    )
    assert rows_of(parse_cache_entries(caches).select("pos", "uuid", "name")) == [
        (0, "a", "x"),
        (5, "a", "é "),
        (6, "b", "z"),
        (7, "b", None),
        (8, "A", None),
    ]
    assert rows_of(get_cached_names(caches)) == [
        (0, "A", None),
        (0, "a", "é "),
        (0, "b", None),
    ]


def make_large_cache(spark, num_entries: int, ending: str = "]"):
    """Build one name cache on an executor, with `num_entries` entries of over 100 bytes each."""
    entry_template = '{"name":"n%1$d","uuid":"%1$036d","expires":"2024-03-01 00:00:00 +0000","x":[",]"]}'
    indices = F.sequence(F.col("id"), F.lit(num_entries - 1))
    entries = F.transform(indices, lambda index: F.format_string(entry_template, index))
    body = F.concat(F.lit(" ["), F.array_join(entries, ","), F.lit(ending)).alias(
        "body"
    )
    cache_df = spark.range(1).select(
        F.col("id").alias("run_id"), F.lit(NOW).alias("sync_ts"), body
    )
    return materialize(cache_df)


def test_cache_over_variant_size_limit_is_fully_parsed_across_partitions(spark):
    entries = parse_cache_entries(make_large_cache(spark, 1_700_000)).withColumn(
        "task", F.spark_partition_id()
    )
    correct_count = F.count_if(
        (F.col("uuid").cast("long") == F.col("pos")) & F.isnotnull("name")
    )
    actual = entries.agg(
        F.count("*"), correct_count, F.count_distinct("task") > 1
    ).first()
    assert actual == (1_700_000, 1_700_000, True)


@pytest.mark.parametrize(
    "ending", ["]\n", ",]", ", ]", "", "] x", "],[]", ',"]', ",{]"]
)
def test_multi_chunk_cache_is_accepted_only_if_well_formed(spark, ending):
    num_entries = parse_cache_entries(
        make_large_cache(spark, 3 * ELEMENTS_PER_CHUNK, ending)
    ).count()
    assert num_entries == (3 * ELEMENTS_PER_CHUNK if ending == "]\n" else 0)
