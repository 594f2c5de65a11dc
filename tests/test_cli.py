"""End-to-end CLI tests, including jobs that read a previous job's output."""

import shutil

import pytest

from aislewise.cli import main
from aislewise.queries import incremental_sql, loading_sql, streams_sql
from aislewise.sources.tables import ShopData
from tests.compare import assert_matches_sql, assert_same_rows, rows, run_sql
from tests.shops import parse_time


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads back its saved result."""

    def run_command(*args):
        result_path = str(tmp_path_factory.mktemp("command") / "result")
        main([*map(str, args), "--save", result_path])
        return spark.read.parquet(result_path)

    return run_command


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "revenue_per_category: Purchase revenue per product category"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize("option", ["--clusters=0", "--days=-1", "--components=few"])
def test_invalid_numeric_options_fail_fast(capsys, option):
    with pytest.raises(SystemExit):
        main(["segment", "--data=unused", "--output=unused", option])
    assert f"argument {option.partition('=')[0]}" in capsys.readouterr().err


def test_sql_accepts_production_table_and_column_names(run, awkward_shop):
    template = """
        SELECT country, category, min(e.{id}) AS first_id, max(e.{time}) AS last_time
        FROM {prefix}events e JOIN {prefix}users USING (user_id)
        JOIN {prefix}products USING (product_id) GROUP BY ALL
    """
    expected_sql = template.format(prefix="shop_", id="event_id", time="event_time")
    production_sql = template.format(prefix="", id="id", time="timestamp")
    assert_matches_sql(
        run("sql", production_sql, "--data", awkward_shop), awkward_shop, expected_sql
    )


def test_segment_exits_cleanly_on_empty_window(spark, awkward_shop, tmp_path, caplog):
    main(
        [
            "segment",
            "--data",
            awkward_shop,
            "--output",
            str(tmp_path),
            "--as-of=2001-01-01",
        ]
    )
    assert "nobody searched" in caplog.text
    assert not list(tmp_path.iterdir())


MERGES = {
    "merge-weekly-users": f"""
        SELECT week, active_users FROM ({incremental_sql.WEEKLY_ACTIVE_USERS_INCREMENTAL})
    """,
    "merge-retention": f"""
        SELECT * EXCLUDE (active_before) FROM ({incremental_sql.COHORT_RETENTION_INCREMENTAL})
    """,
    "merge-revenue": f"""
        SELECT category, revenue_after, purchases
        FROM ({incremental_sql.REVENUE_RESTATEMENT}) WHERE purchases > 0
    """,
    "merge-products": f"SELECT 'unchanged', count(*) FROM ({incremental_sql.PRODUCT_UPSERT})",
}


@pytest.mark.parametrize("command", MERGES)
def test_merge_is_idempotent_when_rerun_with_only_feeds(
    run, awkward_shop, tmp_path, command
):
    feeds_dir = tmp_path / "feeds"
    shutil.copytree(awkward_shop, feeds_dir, ignore=shutil.ignore_patterns("shop_*"))
    for data_dir in (awkward_shop, feeds_dir):
        merged = run(command, "--data", data_dir, "--output", tmp_path / "out")
    assert_same_rows(merged, run_sql(awkward_shop, MERGES[command]))


def test_advance_totals_reports_counts_by_action(run, awkward_shop, tmp_path):
    for as_of in ("2025-06-24", "2025-07-01"):
        action_counts = run(
            "advance-totals",
            "--data",
            awkward_shop,
            "--output",
            tmp_path,
            "--as-of",
            as_of,
        )
    changes_sql = incremental_sql.USER_TOTALS_WINDOW_ADVANCE
    expected = run_sql(
        awkward_shop, f"SELECT action, count(*) FROM ({changes_sql}) GROUP BY action"
    )
    assert_same_rows(action_counts, expected)


def test_loading_commands(run, awkward_shop, tmp_path):
    path_args = ("--data", awkward_shop, "--output", tmp_path)
    metrics = run("refresh", *path_args, "--run=monday")
    assert_matches_sql(metrics, awkward_shop, loading_sql.ANALYTICS_REFRESH)
    metrics = run("refresh", *path_args, "--run=tuesday", "--extend")
    assert_matches_sql(metrics, awkward_shop, loading_sql.ANALYTICS_REFRESH)
    assert_matches_sql(
        run("load-events", *path_args), awkward_shop, loading_sql.EVENT_LOAD_RESUME
    )
    assert run("retry-events", "--output", tmp_path).count() == 3
    assert run("reload", *path_args).count() == 11
    assert sum(count for _, count in rows(run("ingest-searches", *path_args))) == 200
    assert not run("compact-searches", *path_args).isEmpty()


def test_ingests_search_files_and_assigns_user_segments(run, awkward_shop, tmp_path):
    # The second JSON line is intentionally malformed.
    search_json = (
        '{"user_id": "new", "search_query": "lamp", "timestamp": "2025-07-02T10:00:00"}'
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day.jsonl").write_text(
        f'{{"_source": {search_json}}}\n{{"_sou\n'
    )
    status_counts = run(
        "ingest-searches", "--files", tmp_path / "in", "--output", tmp_path / "log"
    )
    assert dict(rows(status_counts)) == {"indexed": 1, "failed": 1}

    run(
        "segment",
        "--data",
        awkward_shop,
        "--output",
        tmp_path / "fit",
        "--as-of=2025-07-01",
    )
    path_args = (
        "--files",
        tmp_path / "in",
        "--segments",
        tmp_path / "fit",
        "--data",
        awkward_shop,
    )
    options = ("--output", tmp_path / "log", "--run=first", "--as-of=2025-07-03")
    users = run("refresh-segments", *path_args, *options).filter("cluster IS NOT NULL")
    assert rows(users.select("user_id", "search_count")) == [("new", 2)]


def test_stream_processes_landing_directory_backlog(spark, run, awkward_shop, tmp_path):
    landing_dir = tmp_path / "landing"
    ShopData(spark, awkward_shop).events.write.parquet(str(landing_dir))
    path_args = (
        "--data",
        awkward_shop,
        "--landing",
        landing_dir,
        "--output",
        tmp_path / "out",
    )
    revenue = run("stream", "revenue", *path_args)
    assert_matches_sql(revenue, awkward_shop, streams_sql.WEEKLY_CATEGORY_REVENUE)
