"""Reports, dimensions and compacted tables that outlive the run that loads them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import clickstream as jobs
from quarry.sources.tables import LandingTable, path_exists

DAYS = [dt.date(2026, 12, 18), dt.date(2026, 12, 19)]


@pytest.fixture(scope="module")
def two_days(spark, data_dir, tmp_path_factory):
    """The log folders of two days beside the lookup tables."""
    root = str(tmp_path_factory.mktemp("two_days"))
    for name in ("known_members", "agent_rules", "access_log"):
        df = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "access_log":
            df = df.where(F.col("source_file").rlike("^/logs/2026/12/(18|19)/"))
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("report", [jobs.user_report, jobs.browser_report])
def test_reports_are_loaded_day_by_day_and_again(spark, two_days, scratch, report):
    whole = {tuple(r) for r in report(spark, two_days).where(F.col("day").isin(*DAYS)).collect()}
    lasting = f"{scratch}/report"
    first = {tuple(r) for r in report(spark, two_days, lasting, DAYS[:1]).collect()}
    assert first == {r for r in whole if r[0] == DAYS[0]}
    second = {tuple(r) for r in report(spark, two_days, lasting, DAYS[1:]).collect()}
    assert first < second and {r[:2] for r in second} == {r[:2] for r in whole}
    visitors = slice(2, 5) if report is jobs.user_report else slice(2, 6)
    assert {r[:2] + r[visitors] for r in second} == {r[:2] + r[visitors] for r in whole}
    for day in DAYS:  # a rerun changes neither its own day nor the other
        assert {tuple(r) for r in report(spark, two_days, lasting, [day]).collect()} == second


def test_a_reloaded_day_leaves_the_other_days_of_the_event_table(spark, two_days, scratch):
    table = f"{scratch}/events"
    loaded = [jobs.daily_event_load(spark, two_days, str(d), table=table).count() for d in (*DAYS, DAYS[0])]
    assert loaded[0] == loaded[2] > 0 and spark.read.parquet(table).count() == loaded[0] + loaded[1]


def test_a_lasting_dimension_keeps_its_ids(spark, scratch):
    def members(*names):
        return spark.createDataFrame([(n, "all") for n in names], "browser string, browser_version string")

    def ids(df):
        return {r.browser: r.id for r in df.collect()}
    table = f"{scratch}/browsers"
    assert ids(jobs.load_browsers(members("b", "d"), table)) == {"b": 1, "d": 2}
    assert ids(jobs.load_browsers(members("c", "a", "d", "a"), table)) == {"b": 1, "d": 2, "a": 3, "c": 4}
    assert ids(jobs.load_browsers(members("c", "a"), table)) == {"b": 1, "d": 2, "a": 3, "c": 4}


def test_compaction_replaces_the_old_files_only_once_the_new_ones_are_complete(spark):
    table = LandingTable(spark, "id long")
    for part in range(3):
        table.land(spark.range(part * 100, part * 100 + 150).repartition(5))
    old = table.location()
    # Made up: a compaction that was cut off has left half of its files.
    spark.range(7).write.parquet(f"{table.folder}/v1")
    assert table.rows().count() == 450 and len(table.rows().inputFiles()) > 12
    table.compact()
    assert table.rows().count() == 450 and table.rows().distinct().count() == 350
    assert len(table.rows().inputFiles()) == 1 and not path_exists(spark, old)
    table.land(spark.range(1))
    assert table.rows().count() == 451
