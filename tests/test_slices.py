from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ebbtide import TtlWindow, rolling_average
from ebbtide.operators import slices as slicing
from ebbtide.operators.arrow import map_slices
from ebbtide.operators.cooldown import apply_cooldown
from ebbtide.operators.guard import compute_guarded_baselines
from ebbtide.operators.joins import skew_join
from ebbtide.operators.median import rolling_median
from ebbtide.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from ebbtide.operators.slices import SLICE, HotKeySlices
from ebbtide.operators.spread import rolling_dispersion
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import TTL_MS, create_df, generate_edge_case_feed

ROW_COUNT = 600_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where one user has a third of the rows, all with the same timestamp."""
    return spark.range(ROW_COUNT).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, 'busy', string(id % 5000)) AS user_id",
        "if(id % 3 = 0, 7L, id) AS at_ms",
    )


@pytest.mark.parametrize("keys", [["user_id"], []])
def test_hot_key_is_distributed_across_slices_and_partitions(skewed, keys):
    slices = HotKeySlices.plan(skewed, keys, ["at_ms", "seq"])
    assigned_df = slices.assign(skewed)
    max_slice_rows = (
        assigned_df.groupBy(*slices.group).count().agg(F.max("count")).first()[0]
    )
    partition_counts_df = (
        assigned_df.repartition(8, *slices.group).groupBy(spark_partition_id()).count()
    )
    assert max_slice_rows < ROW_COUNT / 25
    assert partition_counts_df.agg(F.max("count")).first()[0] < ROW_COUNT / 4


def test_only_hot_keys_are_sliced(skewed):
    slices = HotKeySlices.plan(skewed, ["user_id"], ["at_ms", "seq"])
    assert collect_rows(
        slices.assign(skewed).filter(f"{SLICE} > 0").select("user_id").distinct()
    ) == [("busy",)]
    assert not HotKeySlices.plan(
        skewed.filter("user_id != 'busy'"), ["user_id"], ["at_ms", "seq"]
    ).any_hot


@pytest.mark.parametrize(("keys", "most_slices"), [([], 100), (["user_id"], 2)])
def test_slice_and_broadcast_sizes_are_bounded(
    skewed, sliced, monkeypatch, keys, most_slices
):
    monkeypatch.setattr(slicing, "MAX_SLICES", most_slices)
    skewed.sparkSession.conf.set(slicing.HOT_KEY_ROWS_SETTING, "2000")
    slices = HotKeySlices.plan(skewed, keys, ["at_ms", "seq"])
    assert (
        slices.coarse.most_cuts < 1.2 * most_slices
        and slices.shared(slices.cuts) is slices.cuts
    )
    sizes_df = map_slices(
        slices.assign(skewed),
        slices,
        lambda _, offsets: pa.table({"n": offsets[1:] - offsets[:-1]}),
        "n bigint",
    )
    max_slice_rows, total_rows = sizes_df.agg(F.max("n"), F.sum("n")).first()
    assert max_slice_rows <= 2000 and total_rows == ROW_COUNT


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: rolling_average(df, TtlWindow(TTL_MS)),
        lambda df: rolling_dispersion(df, TtlWindow.all_users(5 * TTL_MS)),
        lambda df: rolling_median(df, TtlWindow(5 * TTL_MS)),
        lambda df: compute_guarded_baselines(df, TTL_MS),
        lambda df: apply_cooldown(df, ["user_id"], 2000),
    ],
    ids=["average", "spread", "median", "guard", "cooldown"],
)
def test_two_level_slicing_matches_unsliced_result(
    spark, request, monkeypatch, operator
):
    df = create_df(spark, generate_edge_case_feed(131)).coalesce(2)
    unsliced_rows = collect_rows(operator(df))
    request.getfixturevalue("sliced")
    monkeypatch.setattr(slicing, "MAX_SLICES", 20)
    assert_rows_equal(operator(df), unsliced_rows, tolerance=1e-9)


def test_skew_join_preserves_rows_for_hot_and_regular_keys(skewed):
    counts_df = skewed.filter("user_id != '1'").groupBy("user_id").count()
    joined_df = (
        skew_join(skewed, counts_df, ["user_id"])
        .groupBy("user_id")
        .agg(F.max("count"), F.count("*"))
    )
    assert_rows_equal(
        joined_df, [(user, count, count) for user, count in collect_rows(counts_df)]
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_span_slices_including_null_keys(
    spark, whole_and_sliced, inclusive
):
    values = [(n * 37) % 101 - 50 for n in range(150)]
    df = create_df(
        spark,
        [(key, n, x) for key in ("a", None) for n, x in enumerate(values)],
        "key string, n int, x bigint",
    )
    aggregates = {
        "total": running_sum("x"),
        "high": running_max("x"),
        "low": running_min("x"),
    }
    result = with_running_aggregates(
        df, HotKeySlices.plan(df, ["key"], ["n"]), aggregates, inclusive=inclusive
    )

    cumulative = [
        (0, None, None),
        *zip(accumulate(values), accumulate(values, max), accumulate(values, min)),
    ]
    assert_rows_equal(
        result,
        [
            (key, n, x, *cumulative[n + inclusive])
            for key in ("a", None)
            for n, x in enumerate(values)
        ],
    )
