"""Catalog queries run and match their reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from channelmart.operators.skew import HOT_GROUP_ROWS
from channelmart.queries.catalog import all_queries
from tests.awkward import write_snapshot
from tests.compare import assert_matches_sql, get_reference_sql

QUERIES = all_queries()
CASES = [
    (snapshot, name) for snapshot in ("usual", "awkward", "empty") for name in QUERIES
]

# Treat small groups as hot keys, disable automatic broadcast joins, and use a non-UTC time zone.
STRESS_CONFIG = {
    HOT_GROUP_ROWS: "7",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="module")
def outcomes(spark, data_dir, tmp_path_factory, request):
    """Run the selected cases concurrently, since each mostly waits on small Spark jobs."""
    stress_session = spark.newSession()
    for key, value in STRESS_CONFIG.items():
        stress_session.conf.set(key, value)
    snapshots = {
        "usual": (spark, f"{data_dir}/sf0.01"),
        "awkward": (stress_session, write_snapshot(tmp_path_factory.mktemp("awkward"))),
        "empty": (spark, write_snapshot(tmp_path_factory.mktemp("empty"), empty=True)),
    }

    def run_case(snapshot: str, name: str) -> int:
        session, snapshot_dir = snapshots[snapshot]
        result_df = QUERIES[name](session, snapshot_dir)
        sql = get_reference_sql(QUERIES[name])
        return (
            assert_matches_sql(result_df, sql, snapshot_dir)
            if sql
            else len(result_df.collect())
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["snapshot"], case["name"]): pool.submit(run_case, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("snapshot", "name"), CASES)
def test_query(outcomes, snapshot, name):
    row_count = outcomes[snapshot, name].result()
    assert row_count > 0 or snapshot != "usual"
