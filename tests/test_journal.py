"""Tests that journal commits are atomic and never delete live files or other writers' files."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest

from aislewise.sources.journal import Journal
from aislewise.sources.schemas import SchemaMismatch, Table
from tests.compare import rows

NUMBERS = Table("numbers", {"id": "bigint"})


def numbers(spark, journal_dir: Path) -> list[int]:
    return sorted(
        number for (number,) in rows(Journal(spark, str(journal_dir)).read(NUMBERS))
    )


def test_failed_step_leaves_no_visible_changes(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    with journal.step("first") as step:
        step.append(NUMBERS, spark.range(2))
    with pytest.raises(ZeroDivisionError), journal.step("second") as step:
        step.replace(NUMBERS, spark.range(5, 9))
        assert step.read(NUMBERS).count() == 4
        raise ZeroDivisionError
    assert numbers(spark, tmp_path) == [0, 1]
    assert Journal(spark, str(tmp_path)).commits == 1
    assert [Path(path).name[:11] for path in journal.unused_paths()] == ["step=000002"]


def test_replacing_table_from_itself_preserves_existing_snapshots(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    with journal.step("fill") as step:
        step.append(NUMBERS, spark.range(3))
    snapshot = journal.read(NUMBERS)
    with journal.step("trim") as step:
        step.replace(NUMBERS, snapshot.filter("id > 0"))
    assert numbers(spark, tmp_path) == [1, 2]
    assert snapshot.count() == 3


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    writer, stale_writer = (Journal(spark, str(tmp_path)) for _ in range(2))
    writer.step("wins").commit()
    with pytest.raises(FileExistsError):
        stale_writer.step("loses").commit()


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    barrier = Barrier(2)

    def try_commit(writer_id: str) -> str | None:
        step = Journal(spark, str(tmp_path)).step("race")
        step.notes["winner"] = writer_id
        barrier.wait(timeout=60)
        try:
            step.commit()
        except FileExistsError:
            return None
        return writer_id

    with ThreadPoolExecutor(2) as pool:
        for _ in range(100):
            committed_writers = list(filter(None, pool.map(try_commit, "ab")))
            assert committed_writers == [Journal(spark, str(tmp_path)).notes["winner"]]
    assert [path.name for path in tmp_path.iterdir()] == ["_journal"]


def test_free_replaced_skips_directories_from_previous_runs(spark, tmp_path):
    def replace_table(journal: Journal) -> str:
        with journal.step("replace") as step:
            step.replace(NUMBERS, spark.range(3))
        return journal.paths(NUMBERS.name)[0]

    previous_run_path = replace_table(Journal(spark, str(tmp_path)))
    journal = Journal(spark, str(tmp_path))
    replaced_path = replace_table(journal)
    _ = replace_table(journal)
    assert journal.free_replaced() == [replaced_path]
    assert journal.unused_paths() == [previous_run_path]
    assert numbers(spark, tmp_path) == [0, 1, 2]


def test_enforces_schema_on_create_and_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for _ in range(2):
        journal.create_if_absent(NUMBERS)
    assert journal.commits == 1 and journal.has(NUMBERS)
    with pytest.raises(SchemaMismatch):
        journal.create_if_absent(Table("numbers", {"id": "string"}))
    with pytest.raises(SchemaMismatch):
        journal.step("fill").append(
            NUMBERS, spark.range(1).selectExpr("CAST(id AS INT)")
        )


def test_reads_published_table_by_name_after_schema_change(spark, tmp_path):
    for report in (
        spark.range(1),
        spark.range(1).selectExpr("array(id) AS ids", "'x' AS label"),
    ):
        with Journal(spark, str(tmp_path)).step("publish") as step:
            step.publish({"report": report})
        assert rows(Journal(spark, str(tmp_path)).table("report")) == rows(report)
    with pytest.raises(LookupError, match="report"):
        Journal(spark, str(tmp_path)).table("another")
