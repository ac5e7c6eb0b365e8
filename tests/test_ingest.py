"""Search-table ingest and profile refresh against DuckDB statements."""

from __future__ import annotations

import pytest
from helpers import assert_matches_sql, assert_same_rows

from searchkin.plans import ingest
from searchkin.schemas import SEARCH_LOG
from searchkin.session import new_work_dir
from searchkin.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ingest_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(ingest.ingest_search_log(spark, data_dir), ingest.INGEST_SEARCH_LOG_SQL, data_dir)


def test_ingest_rerun_adds_nothing_and_is_partitioned(spark, sf001):
    out = new_work_dir(spark, "test_ingest")
    log = read_table(spark, sf001, "search_log")
    first = ingest.merge_into_search_table(log, f"{out}/t", f"{out}/q")
    assert first > 0
    assert ingest.merge_into_search_table(log, f"{out}/t", f"{out}/q") == 0
    table = ingest.read_search_table(spark, f"{out}/t")
    assert table.count() == first
    assert spark.read.parquet(f"{out}/q").count() == spark.read.parquet(f"{out}/q").select("record_id").distinct().count()
    files = spark.read.parquet(f"{out}/t").inputFiles()
    assert all("event_date=" in f for f in files)


def test_ingest_reads_a_log_once(spark):
    # Made-up log lines for the test: copies, a record that is good once and bad twice, and a missing line.
    lines = [(1, "u\t[a]\t1"), (1, "u\t[a]\t1"), (1, "no tab"), (1, "\t[a]"), (2, "no tab"), (2, "no tab"), (3, None), (4, "u\t"), (5, "v\t[b]")]
    log = spark.createDataFrame([(i, "f", line, None, None) for i, line in lines], SEARCH_LOG)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    out = new_work_dir(spark, "test_ingest_once")
    for i, added in enumerate([3, 0]):
        assert ingest.merge_into_search_table(log.mapInArrow(counted, SEARCH_LOG), f"{out}/t", f"{out}/q") == added
        assert read.value == (i + 1) * len(lines)
    searches = ingest.read_search_table(spark, f"{out}/t").select("record_id", "user_id", "query")
    assert_same_rows([tuple(r) for r in searches.collect()], [(1, "u", "[a]"), (3, None, None), (5, "v", "[b]")])
    bad = {r.record_id: r.reason for r in spark.read.parquet(f"{out}/q").collect()}
    assert spark.read.parquet(f"{out}/q").count() == 3
    assert bad.pop(1) in ("no_tab", "empty_user") and bad == {2: "no_tab", 4: "empty_query"}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_refresh_merge_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(ingest.profile_refresh_merge(spark, data_dir), ingest.PROFILE_REFRESH_MERGE_SQL, data_dir)
