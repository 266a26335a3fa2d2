"""End-to-end pipeline that turns raw documents into packed training sequences using the ``ebbtide.llm`` operators.

Each stage consumes the output of the previous one. All but the last return only the ``documents`` columns.
Null and empty texts pass every filter, and empty input gives empty output. ``sf_dir`` contains ``documents.parquet``,
``labels.parquet`` and ``benchmark.parquet``. Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, length, size, split, trim, when

from ebbtide.llm.decontamination import drop_contaminated
from ebbtide.llm.frames import sanitize_text
from ebbtide.llm.line_dedup import LineIndex
from ebbtide.llm.minhash import drop_near_duplicates
from ebbtide.llm.packing import assemble_sequences
from ebbtide.llm.queries import pack_with_checksums
from ebbtide.llm.toxicity import ToxicityModel
from ebbtide.session import get_session
from ebbtide.sources.tables import read_table
from ebbtide.storage.folder import HadoopFolder
from ebbtide.storage.scratch import create_scratch_folder, write_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LONG_LINE_CHARS = 40
# Minimum length of a benchmark item after its long lines are removed; shorter texts could match by chance.
MIN_REMAINING_CHARS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the rows whose text it flags."""
    model = ToxicityModel.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        model.score(docs)
        .filter((col("predicted") == 0) | (sanitize_text() == ""))
        .select(DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five documents, keeping them in the last one. Emptied rows are retained."""
    deduped_df = LineIndex.build(docs, LONG_LINE_CHARS).deduplicate(docs)
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id in each near-duplicate cluster. Rows with a null id are retained."""
    return drop_near_duplicates(docs).select(DOCUMENT_COLUMNS)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the rows whose text quotes a benchmark item.

    Line deduplication has already removed the long inner lines of frequently quoted items, so each item is also
    matched with those lines stripped.
    """
    items_df = read_table(spark, sf_dir, "benchmark").select("item_id", "text")
    lines = split("text", "\n")
    remaining_lines = F.filter(
        lines,
        lambda line, i: i.isin(0, size(lines) - 1)
        | (length(trim(line)) < LONG_LINE_CHARS),
    )
    stripped_df = items_df.filter(size(remaining_lines) < size(lines)).withColumn(
        "text", array_join(remaining_lines, "\n")
    )
    benchmark_df = items_df.union(
        stripped_df.filter(length("text") >= MIN_REMAINING_CHARS)
    )
    return drop_contaminated(docs, benchmark_df).select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences that preserve the source mixture. Return one row per segment."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared scratch folder and read back. The previous stage's
    output is deleted once the write completes, so at most two copies of the corpus are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_folder = HadoopFolder(spark, create_scratch_folder(spark))
    for index, (_, stage) in enumerate(STAGES):
        docs = write_table(
            stage(spark, docs, sf_dir), scratch_folder.child(f"stage-{index}")
        )
        scratch_folder.remove(f"stage-{index - 1}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    options = parser.parse_args(argv)
    assemble_sequences(
        run(get_session("ebbtide corpus"), options.tables)
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
