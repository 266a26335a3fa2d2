import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ebbtide.llm.offsets import seeded_fraction
from ebbtide.llm.sharding import assign_shards, write_shards
from ebbtide.session import overridden
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    sources = rng.choices(["hot", "b", "c", None], [70, 20, 7, 3], k=1987) + [
        f"single{n}" for n in range(16)
    ]
    return documents(
        spark, [(3 * n - 50, f"text {n}", source) for n, source in enumerate(sources)]
    )


def test_shards_are_balanced_and_ordered_by_fractional_rank_for_any_partitioning(
    spark, docs
):
    fractions_df = docs.select(
        seeded_fraction(5, "doc_id"), "doc_id", "source", seeded_fraction(5, "source")
    )
    shuffled = sorted(fractions_df.collect())
    source_counts = Counter(row.source for row in shuffled)
    ranks = Counter()
    sort_keys = []
    for _, doc_id, source, offset in shuffled:
        sort_keys.append(((ranks[source] + offset) / source_counts[source], doc_id))
        ranks[source] += 1
    shard_sizes, expected = Counter(), []
    for position, (_, doc_id) in enumerate(sorted(sort_keys)):
        shard = position * 7 // len(sort_keys)
        expected.append((doc_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    for partitions in (1, 13):
        with overridden(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            assert_rows_equal(
                assign_shards(docs.repartition(partitions), 7, seed=5).drop(
                    "text", "source"
                ),
                expected,
            )


def test_shards_preserve_source_distribution(docs):
    counts = Counter(collect_rows(assign_shards(docs, 8).select("source", "shard")))
    for source, size in docs.groupBy("source").count().collect():
        assert all(abs(counts[source, shard] - size / 8) <= 4 for shard in range(8))


def test_shards_are_written_in_slot_order(docs, tmp_path):
    write_shards(docs, str(tmp_path / "shards"), 3)
    assignments = sorted(
        collect_rows(assign_shards(docs, 3).select("shard", "slot", "text"))
    )
    files = sorted(
        tmp_path.rglob("*.parquet"),
        key=lambda file: [int(p.split("=")[1]) for p in file.parts[-3:-1]],
    )
    written = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert written == [text for *_, text in assignments]


def test_plan_has_no_python_udfs_broadcasts_or_extra_window_shuffle(docs, capsys):
    assign_shards(docs, 8).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow", "Broadcast"))
    assert not re.search(r"hashpartitioning\([^)]*_task", plan)


def test_edge_case_rows_get_unique_slots(spark):
    rows = [
        (None, None, None),
        (None, "", None),
        (1, "a", "s"),
        (1, "a", "s"),
        (1, "b" * 2_000_000, "s"),
    ]
    sharded_df = assign_shards(with_conflicting_columns(documents(spark, rows)), 2)
    assert_rows_equal(
        sharded_df.select("shard", "slot"), [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    )
    assert_rows_equal(sharded_df.select("doc_id", "text", "source"), rows)
    assert_other_columns_preserved(sharded_df, "shard", "slot")
    assert assign_shards(documents(spark, []), 8).collect() == []
