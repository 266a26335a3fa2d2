"""Test that large inputs are split across tasks regardless of storage layout or configured partition count."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from ebbtide.operators.running import running_sum, with_running_aggregates
from ebbtide.operators.slices import HotKeySlices
from ebbtide.plans.days import split_by_day
from ebbtide.reports.capacity import compare_ttls
from ebbtide.session import overridden
from ebbtide.storage.versions import VersionedTables
from ebbtide.streaming.replay import ReplaySource
from tests.support.feeds import generate_large_feed


@pytest.fixture
def two_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def task_sizes(rows):
    return [size for _, size in rows.groupBy(spark_partition_id()).count().collect()]


def test_single_file_micro_batch_is_read_by_multiple_tasks(spark, tmp_path):
    source = ReplaySource(generate_large_feed(spark, 500_000))
    sizes = []
    source.deliver()
    writer = source.stream.writeStream.foreachBatch(
        lambda batch_df, _: sizes.extend(task_sizes(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert max(sizes) < 350_000 and sum(sizes) == 500_000


@pytest.mark.parametrize("size", [800_000, 1_600_000])
def test_sort_task_size_stays_bounded_as_input_grows(spark, two_partitions, size):
    df = generate_large_feed(spark, size)
    sizes = task_sizes(
        with_running_aggregates(
            df,
            HotKeySlices.plan(df, ["user_id"], ["seq"]),
            {"total": running_sum("seq")},
        )
    )
    assert max(sizes) < 300_000 and sum(sizes) == size


def test_daily_batch_and_saved_state_are_read_by_multiple_tasks(spark, tmp_path):
    df = generate_large_feed(spark, 500_000)
    tables = VersionedTables(spark, tmp_path)
    [(_, day_df)] = split_by_day(df)
    with tables.update() as state:
        state.replace("held", df)
    for sizes in map(task_sizes, (day_df, tables.read("held"))):
        assert max(sizes) < 350_000 and sum(sizes) == 500_000


def test_rows_are_shuffled_once_with_partitions_sized_by_event_count(
    spark, two_partitions, capsys
):
    compare_ttls(
        generate_large_feed(spark, 200_000), [1, 10, 100, 1000, 2000, 3000]
    ).explain()
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    ) == ["6"]
