import re

import pytest
from ebbtide.queries import rolling, windows

# The JVM does not JIT-compile methods above this bytecode size, which makes a stage many times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(spark, data_dir, capsys):
    def get_plan(query, mode="simple"):
        query(spark, str(data_dir / "sf0.001")).explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_rolling_average_runs_in_jvm_with_one_shuffle_and_one_sort(explain):
    plan = explain(rolling.rolling_avg_keyed)
    assert [
        plan.count(f"- {operator} ") for operator in ("Exchange", "Sort", "Window")
    ] == [1, 1, 1]
    assert not re.search("Python|Arrow|Join", plan)


@pytest.mark.parametrize(
    "query", [rolling.late_avg_keyed, rolling.late_avg_global, windows.average_timeline]
)
def test_hot_key_splitting_adds_no_extra_input_shuffle(explain, sliced, query):
    plan = explain(query)
    assert plan.count("REPARTITION_BY_COL") == 1
    assert re.search(r"hashpartitioning\([^)]*_slice[^)]*\), REPARTITION_BY_COL", plan)
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|NestedLoop|Cartesian|Python|Arrow", plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(explain):
    assert "arrival_ms" not in explain(rolling.rolling_avg_keyed, "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts_ms",
        explain(windows.live_exclusive, "formatted"),
    )


def test_daily_top_users_applies_window_group_limit_before_shuffle(explain):
    assert re.search(r"WindowGroupLimit .* Partial", explain(windows.daily_top_users))


@pytest.mark.parametrize(
    "query",
    [rolling.late_avg_keyed, rolling.user_vs_global_average, windows.average_timeline],
)
def test_codegen_methods_stay_under_jit_size_limit(spark, explain, sliced, query):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(query, "codegen"))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert 0 < max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_string_keys_are_sorted_once_with_hash_as_leading_sort_key(explain):
    assert re.findall(r"- Sort \[(\w+)", explain(rolling.rolling_avg_keyed)) == [
        "_group_hash"
    ]
