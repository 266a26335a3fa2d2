"""Tests for the corpus pipeline. The toxic term, footer and benchmark item are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import contains, lit

import corpus_pipeline
from ebbtide.llm.frames import materialize
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.feeds import create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}
FOOTER = "This footer is repeated under very many pages."
BENCHMARK_ITEM = "Which café opens first on the corner, and why?"


def write_tables(spark, tables_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        create_df(spark, rows_by_table.get(name, []), schema).coalesce(1).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def test_each_stage_filters_previous_output_and_preserves_unaffected_rows(
    spark, tmp_path
):
    rng = random.Random(24)
    clean = [(n, generate_text(rng, 60)) for n in range(100)]
    edge_cases = [
        (None, generate_text(rng, 9)),
        (200, None),
        (201, ""),
        (202, generate_text(rng, 100_000)),
    ]
    toxic = [
        (n, f"snarkwit {generate_text(rng, 60)} snarkwit") for n in range(300, 330)
    ]
    with_footer = [(n, f"{generate_text(rng, 30)}\n{FOOTER}") for n in range(400, 405)]
    duplicates = [(500, clean[0][1] + " more"), clean[1]]
    contaminated = [(600, f"{generate_text(rng, 30)} {BENCHMARK_ITEM}")]
    rows = [
        (n, text, None, None, len(text or ""))
        for n, text in clean
        + edge_cases
        + toxic
        + with_footer
        + duplicates
        + contaminated
    ]
    labels = [(n, 0) for n, _ in clean[:80]] + [(n, 1) for n, _ in toxic[:20]]
    docs_df = write_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )

    trimmed = [
        (n, text.removesuffix(f"\n{FOOTER}")) for n, text in with_footer[:-1]
    ] + with_footer[-1:]
    expected_by_stage = [
        with_footer + duplicates + contaminated,
        trimmed + duplicates + contaminated,
        trimmed + contaminated,
        trimmed,
    ]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        filtered_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), str(tmp_path))
        )
        assert filtered_df.dtypes == docs_df.dtypes
        assert_rows_equal(
            filtered_df.drop("lang", "source"),
            [(n, text, len(text or "")) for n, text in clean + edge_cases + expected],
        )
        docs_df = filtered_df
    pieces_df = pack(spark, with_conflicting_columns(docs_df), str(tmp_path))
    completeness_df = pieces_df.groupBy("doc_id").agg(
        F.sum("length") == F.max("doc_tokens")
    )
    assert_rows_equal(
        completeness_df, [(n, True) for n, _ in clean + edge_cases + trimmed]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "one", None, None, None)]], ids=["empty", "unlabelled"]
)
def test_pipeline_runs_end_to_end_with_empty_input_tables(spark, tmp_path, rows):
    write_tables(spark, tmp_path, documents=rows)
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/sequences").select("pieces.doc_id"),
        [([row[0]],) for row in rows],
    )


def test_detects_benchmark_quote_after_line_dedup_removes_inner_lines(spark, tmp_path):
    rng = random.Random(25)
    item = f"{BENCHMARK_ITEM}\n{FOOTER}\nShort line.\nAnswer: the bakery."
    rows = [
        (
            n,
            f"{generate_text(rng, 20)} {item if n else BENCHMARK_ITEM[:20]} {generate_text(rng, 20)}",
        )
        for n in range(7)
    ]
    docs_df = write_tables(
        spark, tmp_path, documents=rows, benchmark=[(1, item), (2, None)]
    )
    deduplicated_df = materialize(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    )
    assert deduplicated_df.filter(contains("text", lit(FOOTER))).count() == 1
    assert_rows_equal(
        corpus_pipeline.drop_benchmark_quotes(
            spark, deduplicated_df, str(tmp_path)
        ).select("doc_id"),
        [(0,)],
    )
