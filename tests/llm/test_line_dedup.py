import random
from collections import defaultdict

import numpy as np
import pytest

from ebbtide.llm import line_dedup
from ebbtide.llm.cuckoo import CuckooFilter
from ebbtide.llm.line_dedup import LineIndex
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows

FOOTER = "é" * 20 + "a" * 20


def normalize_line(line):
    return line.strip(" \t\n\v\f\r").encode().lower().decode()


def reference_deduplicate(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def generate_corpus(seed, doc_ids):
    shared_lines = [generate_text(random.Random(n), 10) for n in range(40)] + [
        FOOTER,
        FOOTER[1:],
        FOOTER.upper(),
        "",
    ]
    rng = random.Random(seed)
    whitespace_templates = ["{}", "{}", " {}\r", "\v{}\t\f", "\xa0{}"]

    def generate_line():
        text = (
            rng.choice(shared_lines) if rng.random() < 0.8 else generate_text(rng, 10)
        )
        return rng.choice(whitespace_templates).format(
            text.replace("a", rng.choice("aA"))
        )

    return [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 12))))
        for doc_id in doc_ids
    ]


def assert_deduplicates(spark, index, rows):
    result_df = index.deduplicate(documents(spark, rows)).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    assert_rows_equal(result_df, reference_deduplicate(rows))
    fingerprint_count = sum(
        np.count_nonzero(np.frombuffer(slots, "<u2"))
        for _, slots in collect_rows(index.filters)
    )
    assert fingerprint_count == index.counts.filter("n_docs >= 5").count()


def test_cuckoo_filter_has_no_false_negatives_after_inserts_and_deletes():
    initial_keys, new_keys, absent_keys = np.random.default_rng(12).integers(
        -(2**63), 2**63, (3, 27_000)
    )
    cuckoo = CuckooFilter.of(initial_keys)
    assert (
        len(cuckoo.to_bytes()) == 65_536
        and cuckoo.contains(initial_keys).all()
        and cuckoo.contains(absent_keys).sum() < 12
    )
    cuckoo.delete(initial_keys[:20_000])
    assert (
        cuckoo.insert(new_keys[:20_000])
        and cuckoo.contains(initial_keys[:20_000]).sum() < 12
    )
    stored_keys = np.concatenate([initial_keys[20_000:], new_keys[:20_000]])
    assert CuckooFilter(cuckoo.to_bytes()).contains(stored_keys).all()
    cuckoo.delete(stored_keys)
    assert not any(cuckoo.to_bytes())
    with pytest.raises(KeyError):
        cuckoo.delete(stored_keys[:1])
    assert not CuckooFilter.of(initial_keys[:3]).insert(new_keys[:9])


def test_incremental_upserts_and_deletes_match_full_rebuild(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 20)
    initial_rows = generate_corpus(13, range(30))
    upsert_rows = generate_corpus(14, range(25, 70))
    LineIndex.build(documents(spark, initial_rows)).save(str(tmp_path / "index"))
    initial_index = LineIndex.load(spark, str(tmp_path / "index"))
    index_after_upsert = initial_index.insert(documents(spark, upsert_rows))
    assert index_after_upsert.shards > initial_index.shards
    assert_deduplicates(spark, index_after_upsert, initial_rows[:25] + upsert_rows)
    index_after_delete = index_after_upsert.delete(
        documents(spark, [*upsert_rows, (999, ""), (None, "")]).select("doc_id")
    )
    assert_deduplicates(spark, index_after_delete, initial_rows[:25])
    restored_index = index_after_delete.insert(documents(spark, initial_rows[25:]))
    assert_deduplicates(spark, restored_index, initial_rows)
    assert_rows_equal(restored_index.counts, collect_rows(initial_index.counts))


def test_shards_over_broadcast_limit_fall_back_to_exact_lookup(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 8)
    monkeypatch.setattr(line_dedup, "BROADCAST_FILTER_BYTES", 64)
    rows = generate_corpus(15, range(60))
    assert_deduplicates(spark, LineIndex.build(documents(spark, rows)), rows)


def test_line_dedup_handles_edge_cases(spark):
    rare_line = "four documents hold this line, one of them twice over"
    rows = [(n, f"{FOOTER}\n{rare_line}") for n in (1, 2, 3, 3, 4, None)]
    rows += [
        (5, f"x\n{FOOTER}\n" * 40_000),
        (6, FOOTER),
        (6, None),
        (7, ""),
        (9, f"{FOOTER}\n{FOOTER}"),
        (8, FOOTER),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    index = LineIndex.build(docs_df)
    assert_deduplicates(spark, index, rows)
    assert_other_columns_preserved(index.deduplicate(docs_df), "n_lines", "n_dropped")
    assert_deduplicates(spark, LineIndex.build(documents(spark, [])), [])
