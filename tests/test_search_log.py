"""Tests for search log parsing, export and compaction. The malformed documents are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from aislewise.functions.calendar import TimeWindow
from aislewise.operators.documents import parse_documents
from aislewise.operators.searches import (
    flatten,
    get_latest_searches,
    filter_recent_searches,
)
from aislewise.plans.search_log import SearchLog, compact
from aislewise.queries import search_log_sql
from aislewise.sources import csv_exports, document_log
from aislewise.sources.journal import Journal
from aislewise.sources.schemas import INCOMING_SEARCHES, SEARCHES
from aislewise.sources.scratch import scratch_folder
from aislewise.sources.tables import ShopData
from aislewise.streaming.landing import read_landing
from aislewise.streaming.loads import SearchIngestStream
from tests.compare import (
    CSV_READ_OPTIONS,
    assert_matches_sql,
    assert_same_rows,
    count_files_read,
    rows,
)
from tests.shops import EDGE_CASE_TEXTS, parse_time, create_df


def source(fields: str) -> str:
    return '{"_index": "user_searches", "_source": {' + fields + "}}"


INDEXED = {
    source(""): {},
    " \n" + source('"extra": {"user_id": [1.5]}, "category": null') + "\t": {},
    source('"user_id": "a", "x": 1, "x": 2'): {"user_id": "a"},
    source('"user_id": "a", "user_id": "b"'): {"user_id": "b"},
    '{"meta": {"k": 1, "k": 2}, "_source": {"user_id": "a"}}': {"user_id": "a"},
    source('"user_id": 70001, "category": -3'): {"user_id": "70001", "category": "-3"},
    source('"user_id": ' + "9" * 45): {"user_id": "9" * 45},
    source(r'"search_query": " caf\u00e9 \ud83c\udf81\n\"\\"'): {
        "search_query": ' café 🎁\n"\\'
    },
    source('"search_query": "{}", "USER_ID": "x"'): {"search_query": "{}"},
    source('"clicked_product_ids": "[1]"'): {"clicked_product_ids": ["[1]"]},
    source('"clicked_product_ids": []'): {"clicked_product_ids": []},
    source('"clicked_product_ids": [null]'): {"clicked_product_ids": [None]},
    source('"clicked_product_ids": ["a", null, "a"]'): {
        "clicked_product_ids": ["a", None, "a"]
    },
    source('"timestamp": "2025-03-09T02:30:00.5"'): {
        "search_time": parse_time("2025-03-09T02:30:00.5")
    },
    source('"timestamp": "2024-02-29T23:59:59"'): {
        "search_time": parse_time("2024-02-29T23:59:59")
    },
}
MALFORMED = [
    None,
    "",
    "null",
    "gateway timeout",
    "[" + source("") + "]",
    source("")[:-1],
    source("") + "x",
    source("") + "]",
    source("") + ',"x"]',
    source("") + "," + source(""),
    "{'_source': {}}",
    '{"_source": null}',
    '{"_source": "{}"}',
    '{"_source": [{}]}',
    source('"user_id": 1.0'),
    source('"user_id": 1e3'),
    source('"category": true'),
    source('"search_query": ["a"]'),
    source('"search_query": {"typed": "a"}, "timestamp": "soon"'),
    source('"clicked_product_ids": 7'),
    source('"clicked_product_ids": ["a", 7]'),
    source('"clicked_product_ids": [["a"]]'),
]
BAD_TIMES = [
    '""',
    '"2025-07-01"',
    '"2025-07-01 10:00:00"',
    '"2025-07-01T10:00"',
    '"2025-07-01T10:00:00Z"',
    '"2025-07-01T10:00:00."',
    '"2025-07-01T10:00:00\\n"',
    '"2025-07-01T10:00:00.1234567"',
    '"2025-02-29T10:00:00"',
    '"2025-07-01T24:00:00"',
    '"2025-06-30T23:59:60"',
    '"0000-01-01T00:00:00"',
    "1751364000",
    "{}",
]

texts = st.none() | st.text() | st.text(alphabet=',"\\\r\n\0 #')
searches = st.lists(
    st.tuples(
        texts, texts, st.none() | st.lists(texts), st.none() | st.datetimes(), texts
    ),
    min_size=25,
)
EDGE_CASE_SEARCHES = [
    (text, text, [text, None], datetime.max, text) for text in EDGE_CASE_TEXTS
]
few_large_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)


def documents(spark, bodies):
    return create_df(
        spark,
        INCOMING_SEARCHES,
        [(i, date(2025, 7, 1), b) for i, b in enumerate(bodies)],
    )


def test_parse_documents_sets_status_and_populates_only_indexed_rows(spark):
    expected = [(body, "indexed", values) for body, values in INDEXED.items()]
    expected += [(body, "malformed", {}) for body in MALFORMED]
    expected += [
        (source(f'"user_id": "a", "timestamp": {t}'), "bad_time", {}) for t in BAD_TIMES
    ]
    parsed = parse_documents(documents(spark, [body for body, *_ in expected]))
    assert_same_rows(
        parsed.drop("doc_seq", "batch_date"),
        [
            (body, status, *map(values.get, SEARCHES.columns))
            for body, status, values in expected
        ],
    )


def test_ingest_appends_rows_records_counts_and_retains_failures(spark, tmp_path):
    batch = documents(spark, [source(""), source(""), "{"])
    for _ in range(2):
        counts = SearchLog(spark, str(tmp_path)).ingest(batch)
    log = SearchLog(spark, str(tmp_path))
    assert counts == log.journal.notes["documents"] == {"indexed": 2, "failed": 1}
    assert ShopData(spark, str(tmp_path)).searches.count() == log.searches.count() == 4
    assert rows(log.failed.select("body", "status")) == [("{", "malformed")] * 2


@pytest.mark.parametrize("streamed", [False, True])
def test_ingest_accepts_duplicate_json_keys_in_caller_session(
    spark, tmp_path, streamed
):
    session = spark.newSession()
    landing_dir = str(tmp_path / "landing")
    documents(session, [source('"user_id": "a", "x": 1, "x": 2')]).write.parquet(
        landing_dir
    )
    log = SearchLog(session, str(tmp_path / "log"))
    if streamed:
        stream = read_landing(session, landing_dir, INCOMING_SEARCHES)
        SearchIngestStream(log).start(stream).awaitTermination()
    else:
        log.ingest(session.read.parquet(landing_dir))
    assert rows(log.searches.select("user_id")) == [("a",)]


def test_ingest_files_reads_one_document_per_non_blank_line(spark, tmp_path):
    valid_body = source('"user_id": "a", "timestamp": "2025-03-09T02:30:00.000001"')
    (tmp_path / "in" / "later").mkdir(parents=True)
    (tmp_path / "in" / "one.jsonl").write_bytes(
        f" {{ \r\n{valid_body}\r\n\r\n \t\n".encode()
    )
    (tmp_path / "in" / "later" / "two.jsonl").write_text(valid_body)
    log = SearchLog(spark, str(tmp_path / "log"))
    assert log.ingest_files(str(tmp_path / "in")) == {"indexed": 2, "failed": 1}
    assert (
        rows(log.searches.select("search_time"))
        == [(parse_time("2025-03-09T02:30:00.000001"),)] * 2
    )
    assert rows(log.failed.select("body", "status")) == [(" { ", "malformed")]


@few_large_examples
@given(searches)
@example([*EDGE_CASE_SEARCHES, (None,) * 5])
def test_json_round_trip_preserves_values(spark, records):
    output_dir = scratch_folder(spark, "documents")
    document_log.append_documents(create_df(spark, SEARCHES, records), output_dir)
    assert_same_rows(document_log.read_documents(spark, output_dir), records)


@few_large_examples
@given(searches)
@example([*EDGE_CASE_SEARCHES, (None,) * 5])
def test_csv_round_trip_preserves_values_except_empty_strings(spark, records):
    journal = Journal(spark, scratch_folder(spark, "export"))
    with journal.step("export") as step:
        csv_exports.export_searches(step, flatten(create_df(spark, SEARCHES, records)))
    expected = [
        (user or None, query or None, category or None, len(clicks or []), time)
        for user, query, clicks, time, category in records
    ]
    assert_same_rows(csv_exports.read_exported_searches(journal), expected)


def test_csv_export_overwrites_previous_export_and_writes_header(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for user in ("earlier", "later"):
        user_searches = create_df(spark, SEARCHES, [(user, None, None, None, None)])
        with journal.step("export") as step:
            csv_exports.export_searches(step, flatten(user_searches))
    assert rows(csv_exports.read_exported_searches(journal).select("user_id")) == [
        ("later",)
    ]
    raw_export = spark.read.csv(f"{tmp_path}/searches_csv", **CSV_READ_OPTIONS)
    assert rows(raw_export.select("user_id")) == [("later",)]
    [csv_file] = Path(*journal.paths("searches_csv")).glob("*.csv")
    assert csv_file.read_text().startswith('"user_id","search_query",')


def test_compaction_is_idempotent_and_enables_partition_pruning(
    spark, awkward_shop, tmp_path
):
    log = ShopData(spark, awkward_shop).searches
    compacted = compact(log, str(tmp_path))
    assert_same_rows(compact(compacted, str(tmp_path)), compacted)

    window = TimeWindow(parse_time("2025-06-02"), days=1)
    filtered = filter_recent_searches(ShopData(spark, str(tmp_path)).searches, window)
    assert_same_rows(
        filtered.drop("search_day"), filter_recent_searches(log, window).distinct()
    )
    assert count_files_read(filtered) == 2


@pytest.mark.parametrize("limit", [1, 9, 150])
def test_get_latest_searches_breaks_ties_deterministically(spark, awkward_shop, limit):
    log = ShopData(spark, awkward_shop).searches.repartition(3)
    latest = get_latest_searches(log, TimeWindow(parse_time("2025-07-01")), limit)
    statement = search_log_sql.LATEST_SEARCHES.replace("10000", str(limit))
    assert_matches_sql(latest, awkward_shop, statement, ordered=True)
