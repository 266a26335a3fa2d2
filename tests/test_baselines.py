import random

import pytest

from ebbtide.operators import cooldown, guard
from ebbtide.operators.clipping import compute_clipped_baselines
from ebbtide.operators.cooldown import apply_cooldown
from ebbtide.operators.guard import compute_guarded_baselines
from ebbtide.operators.spikes import SpikeRule, baseline_window, flag_spikes
from ebbtide.storage.folder import HadoopFolder
from ebbtide.storage.scratch import write_table
from tests.support import brute_force
from tests.support.brute_force import clip_outliers, compute_guarded_averages
from tests.support.compare import assert_rows_equal
from tests.support.feeds import TTL_MS, Txn, create_df, generate_edge_case_feed


def test_spikes_match_brute_force(spark, whole_and_sliced):
    rows = generate_edge_case_feed(21)
    result = flag_spikes(
        create_df(spark, rows),
        TTL_MS,
        {"twice": SpikeRule(2), "fivefold": SpikeRule(5)},
    )
    baselines = {
        row: brute_force.get_window_rows(row, rows, baseline_window(TTL_MS))
        for row in rows
    }
    expected = [
        (row.seq, *(brute_force.is_spike(row, baseline, m) for m in (2, 5)))
        for row, baseline in baselines.items()
    ]
    assert any(is_2x_spike for _, is_2x_spike, _ in expected)
    assert_rows_equal(result.select("seq", "twice", "fivefold"), expected)


def test_exactly_three_times_the_mean_is_not_a_spike(spark):
    last_amounts = {"at": 0.3, "above": 0.31}
    rows = [
        Txn(n, user, last if n == 5 else 0.1, n, n)
        for user, last in last_amounts.items()
        for n in range(6)
    ]
    result = flag_spikes(create_df(spark, rows), TTL_MS, {"spike": SpikeRule()})
    assert_rows_equal(result.filter("spike").select("user_id"), [("above",)])


def test_guarded_baselines_match_brute_force(spark, whole_and_sliced):
    rows = generate_edge_case_feed(22)
    expected = compute_guarded_averages(rows, TTL_MS)
    assert not all(admitted for *_, admitted, _, _ in expected)
    assert_rows_equal(
        compute_guarded_baselines(create_df(spark, rows), TTL_MS), expected
    )


def test_sustained_fraud_across_slices_does_not_inflate_baseline(spark, sliced):
    rows = [Txn(n, "a", 10.0 if n < 10 else 40.0, n, n) for n in range(70)]
    expected = compute_guarded_averages(rows, TTL_MS)
    assert sum(admitted for *_, admitted, _, _ in expected) == 10
    assert_rows_equal(
        compute_guarded_baselines(create_df(spark, rows), TTL_MS), expected
    )


@pytest.mark.parametrize("fraud_in_ten", [10, 4])
def test_guard_converges_quickly_on_sustained_fraud_and_deletes_intermediate_tables(
    spark, sliced, monkeypatch, fraud_in_ten
):
    row_counts_by_path = {}

    def spy_write_table(df, path):
        table = write_table(df, path)
        if path.endswith("verdicts"):
            row_counts_by_path[path] = table.count()
        return table

    monkeypatch.setattr(guard, "write_table", spy_write_table)
    spark.conf.set("spark.ebbtide.hotKeyRows", "1000")
    rows = [
        Txn(n, "a", 40.0 if n >= 10 and n % 10 < fraud_in_ten else 10.0, n, n)
        for n in range(2000)
    ]
    assert_rows_equal(
        compute_guarded_baselines(create_df(spark, rows), TTL_MS),
        compute_guarded_averages(rows, TTL_MS),
    )
    row_counts = list(row_counts_by_path.values())
    assert 1 < len(row_counts) <= 4 and row_counts == sorted(
        set(row_counts), reverse=True
    )
    assert [HadoopFolder(spark, path).has("") for path in row_counts_by_path] == [
        False
    ] * (len(row_counts) - 1) + [True]


def test_hot_key_cooldown_with_multilevel_chaining_matches_brute_force(
    spark, sliced, monkeypatch
):
    monkeypatch.setattr(cooldown, "SLICES_PER_CHAIN", 5)
    rows = generate_edge_case_feed(25) + [
        Txn(10_000 + n, "steady", 1.0, 0, 70 * (n // 2)) for n in range(400)
    ]
    assert_rows_equal(
        apply_cooldown(create_df(spark, rows), ["user_id"], 300),
        brute_force.filter_with_cooldown(rows, 300),
    )


@pytest.mark.parametrize("pause_ms", [500, 2000, 10 * TTL_MS])
def test_cooldown_matches_brute_force(spark, whole_and_sliced, pause_ms):
    rows = generate_edge_case_feed(23) + [
        Txn(10_000 + n, "steady", 1.0, 0, 70 * n) for n in range(300)
    ]
    assert_rows_equal(
        apply_cooldown(create_df(spark, rows), ["user_id"], pause_ms),
        brute_force.filter_with_cooldown(rows, pause_ms),
    )


def test_clipping_matches_exact_arithmetic(spark, whole_and_sliced):
    rng = random.Random(24)
    amounts_by_user = {
        "skewed": [rng.lognormvariate(3, 1.2) for _ in range(400)],
        "ladder": [1.0 + n % 60 / 100 for n in range(100)]
        + [10.0**power for power in range(2, 30, 3)],
        "exactly three sigmas": [0.0] * 9 + [1.0],
        "just beyond": [0.0] * 10 + [1.0],
        "refunds": [-5.0, -5.005, -4.0] * 6 + [-900.0],
        "": [7.25],
    }
    rows = [
        Txn(0, user, amount, 0, 0)
        for user, amounts in amounts_by_user.items()
        for amount in amounts
    ]
    assert_rows_equal(
        compute_clipped_baselines(create_df(spark, rows)),
        [(user, *clip_outliers(amounts)) for user, amounts in amounts_by_user.items()],
    )
