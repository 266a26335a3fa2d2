"""Tests for decontamination. The benchmark items and their deliberately corrupted quotes are synthetic."""

import random

import numpy as np
import pytest

from ebbtide.llm import decontamination
from ebbtide.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from ebbtide.llm.edit_search import FuzzyPatternMatcher, find_best_match_end
from ebbtide.llm.folding import normalize_texts
from ebbtide.llm.queries import benchmark_contamination
from ebbtide.sources.tables import read_table
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import create_df

BENCHMARK_ITEM = "Which café opens first on the corner, and why?"


def items(spark, rows):
    return create_df(spark, rows, "item_id bigint, text string").coalesce(1)


def reference_edit_distances(pattern, text):
    """Return the minimum edit distance to a substring ending at each position, using standard dynamic programming."""
    code_points = np.array(list(map(ord, text)), np.int64)
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for character in pattern:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row


def apply_random_edits(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randrange(2) :]
        )
    return text


def test_normalization_preserves_unicode_words_and_tracks_original_offsets():
    normalized = normalize_texts(["", "¡Hé,  WORLD!", "İ 字-7"])
    assert normalized.text() == " " + " hé world " + " i 字 7 "
    assert normalized.original_position(1, normalized.text().index("w")) == 6


def test_bit_vector_edit_distance_matches_reference():
    rng = random.Random(9)
    for _ in range(200):
        pattern, text = (
            "".join(rng.choices("abé", k=rng.randint(min_length, 150)))
            for min_length in (1, 0)
        )
        expected = reference_edit_distances(pattern, text)
        assert find_best_match_end(pattern, text) == (expected.min(), expected.argmin())


@pytest.mark.parametrize("error_rate", [0.0, 0.02, 0.1, 0.25])
def test_fuzzy_matcher_has_no_false_negatives_or_false_positives(error_rate):
    rng, alphabet = random.Random(10), "abcá"
    patterns = [
        "".join(rng.choices(alphabet, k=rng.randint(8, 130))) for _ in range(11)
    ] + ["ab" * 20]
    texts = []
    for pattern in patterns * 8:
        quote = apply_random_edits(
            rng,
            pattern,
            rng.randint(0, int(2 * error_rate * len(pattern)) + 2),
            alphabet,
        )
        texts.append(
            quote.join(
                "".join(rng.choices(alphabet, k=rng.choice([0, 30]))) for _ in range(2)
            )
        )
    normalized, expected = normalize_texts(texts), []
    for row, text in enumerate(texts):
        for pattern_index, pattern in enumerate(patterns):
            distances = reference_edit_distances(pattern, f" {text} ")
            if distances.min() <= int(len(pattern) * error_rate):
                expected.append(
                    (
                        row,
                        pattern_index,
                        distances.min(),
                        normalized.bounds[row] + distances.argmin(),
                    )
                )
    matches = FuzzyPatternMatcher(patterns, error_rate).find(normalized)
    assert [
        (match.row, match.pattern, match.edits, match.end) for match in matches
    ] == expected
    assert len(expected) > 20 and len({row for row, *_ in expected}) < len(texts)


def test_match_offsets_refer_to_original_text_regardless_of_block_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 150)
    rng = random.Random(11)
    other_item = generate_text(rng, 30)
    filler = generate_text(rng, 150_000)
    corrupted_quote = "WHICH!! CAFÉ!! OPNS!! FIRST!! ON!! THE!! CORNER!! AND!! WHY"
    rows = [
        (1, f"😀.. {corrupted_quote}!!"),
        (2, f"{filler} {other_item} {BENCHMARK_ITEM}"),
        (3, BENCHMARK_ITEM[:25]),
        (4, BENCHMARK_ITEM[25:]),
        (5, filler),
    ]
    benchmark_df = items(
        spark,
        [
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM.lower()),
            (8, other_item),
            (9, None),
            (10, "the"),
            (11, ""),
        ],
    )
    item_start = len(filler) + len(other_item) + 2
    expected = [(1, item_id, 1, 4, 4 + len(corrupted_quote)) for item_id in (7, None)]
    expected += [
        (2, item_id, 0, item_start, item_start + len(BENCHMARK_ITEM) - 1)
        for item_id in (7, None)
    ]
    expected += [(2, 8, 0, len(filler) + 1, item_start - 1)]
    assert_rows_equal(
        find_benchmark_matches(documents(spark, rows), benchmark_df).drop("text_hash"),
        expected,
    )


def test_rows_with_null_or_duplicate_ids_are_flagged_by_text(spark):
    clean = [(None, "clean"), (1, "clean"), (2, None), (3, "")]
    contaminated = [(None, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM)]
    docs_df = with_conflicting_columns(documents(spark, clean + contaminated))
    benchmark_df = items(spark, [(7, BENCHMARK_ITEM)])
    flagged_df = flag_contaminated(docs_df, benchmark_df)
    expected = [(*row, False, 0) for row in clean] + [
        (*row, True, 1) for row in contaminated
    ]
    assert_rows_equal(
        flagged_df.select("doc_id", "text", "contaminated", "n_items"), expected
    )
    assert_other_columns_preserved(
        flagged_df, "contaminated", "item_id", "start", "end"
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df).select("doc_id", "text"), clean
    )
    assert drop_contaminated(docs_df, items(spark, [])).count() == docs_df.count()
    assert flag_contaminated(documents(spark, []), benchmark_df).collect() == []


def test_flags_stored_documents_containing_benchmark_items(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    patterns = [
        normalize_texts([text]).text().strip()
        for _, text in collect_rows(read_table(spark, tables_dir, "benchmark"))
    ]
    texts = {
        row[0]: normalize_texts([row[1]]).text()
        for row in collect_rows(read_table(spark, tables_dir, "documents"))
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(pattern in text for pattern in patterns)
    }
    flagged = (
        benchmark_contamination(spark, tables_dir).filter("contaminated").collect()
    )
    assert (
        exact_match_ids
        and {row.doc_id for row in flagged if row.edits == 0} == exact_match_ids
    )
    assert all(
        reference_edit_distances(patterns[row.item_id], texts[row.doc_id]).min()
        == row.edits
        for row in flagged
    )
