"""Tests that streaming jobs process each micro-batch exactly once across restarts."""

from pathlib import Path

import pytest
from aislewise.queries import kpis_sql, streams_sql
from aislewise.sources.journal import Journal
from aislewise.sources.tables import ShopData
from aislewise.streaming import landing, loads, reports
from tests.compare import assert_matches_sql


def test_profiles_survive_compaction_and_restarts(spark, awkward_shop, tmp_path):
    def create_job():
        return reports.SearchProfileStream(
            Journal(spark, str(tmp_path)), compact_every=2
        )

    profiles = landing.replay(ShopData(spark, awkward_shop), create_job, batches=4)
    assert_matches_sql(profiles, awkward_shop, streams_sql.USER_SEARCH_PROFILES)
    journal = create_job().journal
    assert journal.commits == 4 and len(journal.paths(reports.PROFILES.name)) == 2


@pytest.mark.parametrize("folders", [[], ["day"]], ids=["flat", "partitioned"])
def test_replays_multi_file_table_without_copying(
    spark, awkward_shop, tmp_path, monkeypatch, folders
):
    events = ShopData(spark, awkward_shop).events.selectExpr(
        "*", "weekday(event_time) AS day"
    )
    events.repartition(6).write.partitionBy(folders).parquet(
        f"{tmp_path}/shop_events.parquet"
    )
    monkeypatch.delattr(landing, "scratch_folder")
    commits_at_startup = []

    def create_job():
        journal = Journal(spark, str(tmp_path / "out"))
        commits_at_startup.append(journal.commits)
        return reports.WeeklyUsersStream(journal)

    weekly = landing.replay(ShopData(spark, str(tmp_path)), create_job)
    assert_matches_sql(weekly, awkward_shop, kpis_sql.WEEKLY_ACTIVE_USERS)
    create_job()
    assert commits_at_startup == [0, 1, 3]


def test_rejects_stale_checkpoint(spark, awkward_shop, tmp_path):
    shop = ShopData(spark, awkward_shop)
    job = reports.RevenueStream(Journal(spark, str(tmp_path)), shop.products)
    job.process(shop.events, batch_id=5)
    with pytest.raises(RuntimeError, match="behind its tables"):
        job.process(shop.events, batch_id=0)
