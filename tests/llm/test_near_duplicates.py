import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from ebbtide.llm import components, embeddings, minhash
from ebbtide.llm.embeddings import QuantisedVectors, find_near_duplicate_vectors
from ebbtide.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_rows_equal
from tests.support.feeds import create_df


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def get_shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"new{rng.random()}"
    return edited


def create_vectors_df(spark, rows):
    return create_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    ).coalesce(2)


def test_graph_contraction_finds_components_of_chains_and_stars(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 40)
    rng = random.Random(16)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(n, 300) for n in range(200, 280)]
        + [(7, 7), (-5, 300), (300, -5)]
    )
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(50)]
    components_df = components.find_connected_components(
        create_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows_equal(
        components_df,
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_lsh_miss_rate_matches_predicted_probability():
    settings = MinHashSettings(words=1, halves=4)
    rng = random.Random(17)
    texts = [
        " ".join(part)
        for base in (words(rng, 60) for _ in range(3000))
        for part in (base[:48], base[12:])
    ]
    signatures = minhash._compute_signatures(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts}), settings
    )
    halves = np.array(signatures["halves"].to_pylist())
    collisions = halves[0::2] == halves[1::2]
    miss_rate = (
        1 - (collisions[:, 0::2].any(axis=1) & collisions[:, 1::2].any(axis=1)).mean()
    )
    assert abs(miss_rate - settings.miss_probability(0.6)) < 0.03
    assert MinHashSettings().miss_probability(0.75) < 5e-5


def test_document_groups_match_brute_force_comparison(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCS", 6)
    rng = random.Random(18)
    original = words(rng, 120)
    shared_prefix = words(rng, 70)
    chain_words = words(rng, 400)
    threshold_words = words(rng, 45)
    texts = [original] * 30 + [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [shared_prefix + words(rng, rng.randint(3, 60)) for _ in range(80)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 11)]
    texts += [threshold_words[:34], threshold_words[:44], threshold_words[12:]] + [
        words(rng, rng.randint(1, 40)) for _ in range(40)
    ]
    texts = [" ".join(text) for text in texts] + [
        "A b",
        "a\t\vB ",
        "a\xa0b",
        "É",
        "é",
        "x " * 5,
        "x " * 50,
        "x",
    ]
    rows = list(zip(rng.sample(range(-100, 1000), len(texts)), texts))
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    expected = [
        (n, len(shingles[n]), component_id, n == component_id)
        for n, component_id in reference_connected_components(shingles, edges).items()
    ]
    assert_rows_equal(find_near_duplicates(documents(spark, rows)), expected)


def test_document_dedup_handles_edge_cases(spark):
    rng = random.Random(19)
    long_text = generate_text(rng, 120_000)
    prefix = generate_text(rng, 3000)
    retained_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a b"),
        (None, "a b"),
        (4, "a b"),
        (6, f"{prefix} {long_text}"),
    ]
    retained_rows += [(8, prefix)]
    duplicate_rows = [(4, "a b"), (5, "a b"), (5, "a b"), (7, long_text)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, retained_rows + duplicate_rows))
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), retained_rows)
    assert_other_columns_preserved(deduplicated_df)
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_quantised_bound_keeps_pairs_meeting_threshold_and_prunes_distant_pairs():
    rng = np.random.default_rng(20)
    for dimension in (2, 64, 1500):
        vectors = rng.normal(size=dimension) + 0.15 * rng.standard_t(
            3, size=(300, dimension)
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        cosines = unit_vectors @ unit_vectors.T
        is_candidate = np.zeros((300, 300), bool)
        threshold = float(np.median(cosines))
        for left, right in QuantisedVectors.of(vectors).possible_pairs(
            QuantisedVectors.of(vectors), threshold
        ):
            is_candidate[left, right] = True
        assert (
            is_candidate[cosines >= threshold].all()
            and not is_candidate[cosines < threshold - 0.15].any()
        )


def test_vector_groups_match_brute_force_comparison(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SMALL_BLOCK_VECTORS", 40)
    rng = np.random.default_rng(21)
    vectors = rng.normal(size=(6, 16))[rng.integers(6, size=400)] + 0.19 * rng.normal(
        size=(400, 16)
    )
    vectors = np.concatenate(
        [vectors, vectors[:30], 3 * vectors[:5], np.repeat(vectors[:1], 50, axis=0)]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.choice([1, 1, 1, 2], len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    expected = [
        (n, int(count) - 1, component_ids[n], component_ids[n] == n)
        for n, count in zip(ids, adjacency.sum(axis=1))
    ]
    assert 20 < len(set(component_ids.values())) < 350
    assert_rows_equal(
        find_near_duplicate_vectors(
            create_vectors_df(spark, zip(ids, vectors.tolist(), labels.tolist()))
        ),
        expected,
    )


def test_vector_dedup_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singleton_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singleton_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    singleton_rows += [(23, [1.0, -1.0], 1), (23, [1.0, -1.0], 2), (23, [1.0], 1)]
    duplicate_rows = [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
    ]
    expected = [(n, 0, n, True) for n, *_ in singleton_rows] + [
        (n, 3, 30, n == 30) for n, *_ in duplicate_rows
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(
            with_conflicting_columns(
                create_vectors_df(spark, singleton_rows + duplicate_rows)
            )
        ),
        expected,
    )
    assert find_near_duplicate_vectors(create_vectors_df(spark, [])).collect() == []
