"""All numbers, dates and addresses here are made up for the tests."""

import random
import re
from datetime import date

import pytest

from ebbtide.llm.feistel import FeistelCipher
from ebbtide.llm.pseudonyms import luhn_residue, pseudonymise, depseudonymise
from ebbtide.sources.tables import read_table
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows

SECRET = "made up for the test"
PII_SAMPLES = [
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("account", "4111111111111112"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (017) 555-7713"),
    ("phone", "+49 30 901820"),
    ("ipv4", "198.51.100.7"),
    ("date", "2024-02-29"),
    ("date", "31.12.1999"),
    ("email", "Jo.Doe34@mail7.example.com"),
]


def collect_pseudonymised(spark, texts, secret=SECRET):
    return sorted(pseudonymise(documents(spark, enumerate(texts)), secret).collect())


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation(size):
    permuted = [
        FeistelCipher(SECRET).permute(value, size, "t") for value in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert [
        FeistelCipher(SECRET, backwards=True).permute(ciphertext, size, "t")
        for ciphertext in permuted
    ] == list(range(size))
    assert size < 10 or permuted != [
        FeistelCipher(SECRET).permute(value, size, "u") for value in range(size)
    ]


def test_pseudonyms_are_valid_and_preserve_format(spark):
    texts = [f"é😀 {value}, done" for _, value in PII_SAMPLES]
    rows = collect_pseudonymised(spark, texts)
    second_pass_rows = collect_pseudonymised(spark, [row.text for row in rows])
    for (kind, value), text, row, second_pass_row, other_secret_row in zip(
        PII_SAMPLES,
        texts,
        rows,
        second_pass_rows,
        collect_pseudonymised(spark, texts, "other"),
    ):
        assert row.pii == second_pass_row.pii == [(kind, 3, 3 + len(value))]
        assert shape(row.text) == shape(text) and row.text.endswith(", done")
        assert len({text, row.text, other_secret_row.text}) == 3
    assert luhn_residue("79927398713") == luhn_residue(rows[1].text[3:18]) == 0


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    cards = ["4111111111111111", "4111-1111-1111-1111"]
    phones = ["+1 (017) 555-7713", "017.555.7713"]
    dates = ["2024-02-29T10:00", "29.02.2024", "02/29/2024"]
    digits = [
        re.sub(r"\D", "", row.text)
        for row in collect_pseudonymised(spark, cards + phones + dates)
    ]
    assert digits[0] == digits[1] and digits[2] == "1" + digits[3]
    pseudonymised_date = date.fromisoformat(digits[4][:8])
    assert digits[5:] == [
        f"{pseudonymised_date:%d%m%Y}",
        f"{pseudonymised_date:%m%d%Y}",
    ]


def test_non_pii_lookalikes_are_unchanged(spark):
    texts = [
        "2023-02-29",
        "300.1.1.1",
        "1.2.3.4.5",
        "666-05-1120",
        "DE00370400440532013000",
        "x4111111111111111",
    ]
    texts += ["1741000000001", "Version 2.0.", "a@b"]
    assert [(row.text, row.pii) for row in collect_pseudonymised(spark, texts)] == [
        (text, []) for text in texts
    ]


def test_depseudonymise_restores_original_text(spark, data_dir):
    rng = random.Random(6)
    fragments = [value for _, value in PII_SAMPLES] + [
        " ",
        " ",
        ", ",
        "-",
        ".",
        "\n",
        "12",
        "3456",
        "word",
        "é",
    ]
    random_docs_df = documents(
        spark, [(n, "".join(rng.choices(fragments, k=12))) for n in range(1000)]
    )
    docs_df = (
        read_table(spark, str(data_dir / "sf0.01"), "documents")
        .select(random_docs_df.columns)
        .union(random_docs_df)
    )
    assert_rows_equal(
        depseudonymise(pseudonymise(docs_df, SECRET), SECRET).drop("pii"),
        collect_rows(docs_df),
    )


def test_pseudonymise_handles_edge_cases(spark):
    long_text = "word " * 400_000 + "078-05-1120"
    docs_df = documents(spark, [(None, None), (1, ""), (2, long_text), (2, long_text)])
    result_df = pseudonymise(with_conflicting_columns(docs_df), SECRET)
    summary_df = result_df.selectExpr(
        "doc_id", "length(text)", "pii.start", "contains(text, '078-05')"
    )
    assert_rows_equal(
        summary_df,
        [
            (None, None, [], None),
            (1, 0, [], False),
            *[(2, len(long_text), [2_000_000], False)] * 2,
        ],
    )
    assert_other_columns_preserved(result_df, "pii")
    assert pseudonymise(documents(spark, []), SECRET).collect() == []
