"""Results do not change when tasks fail partway through and are retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from channelmart.operators.ordering import OrderedGroups, with_new_ids
from channelmart.sources.warehouse import Warehouse
from channelmart.tables import Table
from tests.helpers import values


def fail_first_task_attempt(df):
    """Return the same rows, failing each task's first attempt after it emits one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up loss of the task")

    return df.mapInArrow(inject_failure, df.schema)


def test_retried_append_writes_rows_once_with_unique_ids(spark, tmp_path):
    table = Table("rows", {"key": "bigint", "id": "bigint"})
    warehouse = Warehouse(spark, str(tmp_path))
    keyed_df = with_new_ids(spark.range(100).repartition(4), 0, "key")
    with warehouse.step("load") as step:
        step.append(table, fail_first_task_attempt(keyed_df))
    assert values(warehouse.read(table), "id") == list(range(100))
    assert len(set(values(warehouse.read(table), "key"))) == 100


@pytest.mark.usefixtures("group_route")
def test_ordered_groups_preserve_order_after_task_retry(spark):
    df = fail_first_task_attempt(
        spark.range(100, numPartitions=4).withColumn("group", F.lit("one"))
    )
    annotated_df = OrderedGroups(df, ["group"], ["id"]).annotate(
        df,
        lambda window: {"next": F.lead("id", default=100).over(window)},
        numbered=True,
    )
    assert values(annotated_df, "id", "group_index", "next") == [
        (n, n, n + 1) for n in range(100)
    ]
