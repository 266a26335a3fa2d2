"""All credentials here are made up for the tests."""

import hashlib
import random
import re

from ebbtide.llm.queries import secret_spans
from ebbtide.llm.secret_scan import DEFAULT_RULES, SecretRule, scan_secrets
from ebbtide.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    build_index,
    search_index,
    build_trigram_query,
)
from ebbtide.sources.tables import read_table
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows

TEXT_FRAGMENTS = [
    *(
        "PassWord",
        "passwd",
        "ſecret",
        "token",
        "API_KEY",
        "apikey",
        '"',
        "'",
        " ",
        ":",
        "=",
        " = ",
    ),
    *("é😀", "\n", "abc"),
    *(
        "AKIA",
        "ABCDEFGH12345678",
        "0123456789ab",
        "0123456789abcdef01234567",
        "-----BEGIN RSA PRIVATE KEY-----",
    ),
    *(
        " ghp_" + "x" * 36,
        " xoxb-" + "0" * 10,
        " sk_live_" + "x" * 16,
        " eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    ),
    *("Authorization: Bearer " + "x" * 16, "db://me:made-up@host"),
]


def reference_scan(text, rules=DEFAULT_RULES):
    spans = [
        (
            match.start(0 if rule.kind == "assign" else rule.group),
            rule_index,
            rule.kind,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def get_trigrams(text):
    data = text.encode().lower()
    return {
        int.from_bytes(data[start : start + 3], "big") for start in range(len(data) - 2)
    }


def holds(query, trigrams):
    results = (
        holds(part, trigrams) if isinstance(part, TrigramQuery) else part in trigrams
        for part in query.parts
    )
    return all(results) if query.needs_all else any(results)


def test_trigram_query_has_no_false_negatives():
    rng, selective_count = random.Random(7), 0

    def generate_pattern(depth):
        if depth == 0:
            return rng.choice(
                [
                    "a",
                    "B",
                    "ab",
                    "ba",
                    "abé",
                    "[ab]",
                    "[^a]",
                    "[a-c]",
                    ".",
                    r"\b",
                    "(?!b)",
                    "(?i:b)",
                ]
            )
        template = rng.choice(
            ["{}{}"] * 4
            + ["({}|{})", "(?:{})?{}", "(?:{})+{}", "{}(?:{})*", "(?:{}){{2,4}}{}"]
        )
        return template.format(generate_pattern(depth - 1), generate_pattern(depth - 1))

    texts = ["".join(rng.choices("aabbBé ", k=14)) for _ in range(150)]
    for regex in (generate_pattern(rng.randint(1, 3)) for _ in range(600)):
        query = build_trigram_query(regex)
        matches = [
            match[0] for text in texts if (match := re.search(regex, text, re.ASCII))
        ]
        assert all(holds(query, get_trigrams(match)) for match in matches), regex
        selective_count += bool(matches) and query != MATCH_ALL
    assert selective_count > 50


def test_only_rule_without_literals_requires_full_scan():
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == get_trigrams("akia")


def test_posting_lists_are_complete_and_intersected_on_search(spark):
    texts = ["a TOKEN", "tok oke", "tok oke ken", "to", "ken é", ""]
    index_df = build_index(documents(spark, enumerate(texts)))
    postings = [
        (trigram, n) for n, text in enumerate(texts) for trigram in get_trigrams(text)
    ]
    assert_rows_equal(index_df.selectExpr("trigram", "explode(doc_ids)"), postings)
    candidates_df = search_index(
        index_df, {4: build_trigram_query("token"), 9: build_trigram_query("a t|n é")}
    )
    assert_rows_equal(candidates_df, [(0, [4, 9]), (2, [4]), (4, [9])])


def test_scan_matches_brute_force_reference(spark):
    rng = random.Random(8)
    rows = [
        (n // 2, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))))
        for n in range(1500)
    ]
    rows += [
        (None, "token=abcdef"),
        (None, None),
        (1, "é " * 1_200_000 + "secret: 'abcdef'"),
        rows[5],
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    for index_df in (None, build_index(docs_df)):
        scanned_df = scan_secrets(docs_df, index=index_df)
        results = scanned_df.select("text", "secrets").collect()
        assert len(results) == len(rows) and all(
            secrets == reference_scan(text) for text, secrets in results
        )
    assert {secret.kind for _, secrets in results for secret in secrets} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert_other_columns_preserved(scanned_df, "secrets")


def test_rules_run_only_on_index_candidates(spark):
    docs_df = documents(spark, [(1, "token=" + "a" * 24)])
    [row] = scan_secrets(
        docs_df, index=build_index(documents(spark, [(1, "clean")]))
    ).collect()
    assert row.secrets == [("hex", 6, 30)]
    assert scan_secrets(docs_df, [SecretRule("any", "a+")]).first().secrets == [
        ("any", 6, 30)
    ]
    assert scan_secrets(documents(spark, [])).collect() == []


def test_secret_spans_query_returns_counts_digest_and_spans(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ):
        base_spans, all_spans = reference_scan(text, DEFAULT_RULES[:3]), reference_scan(
            text
        )
        counts = [
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized = [
            ",".join("{}:{}:{}".format(*span) for span in spans)
            for spans in (base_spans, all_spans)
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized[0].encode()).hexdigest(),
                serialized[1],
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(secret_spans(spark, tables_dir), expected)


def test_assignment_span_starts_at_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    rows = [(1, f'😀 Token = "{"a" * 24}"'), (2, "password=abcde"), (3, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35"
    empty_digest = hashlib.sha256(b"").hexdigest()
    expected_match = (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert_rows_equal(
        secret_spans(spark, str(tmp_path)),
        [
            expected_match,
            (2, 0, 0, 0, empty_digest, ""),
            (3, 0, 0, 0, empty_digest, ""),
        ],
    )
