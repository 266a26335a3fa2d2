"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The method follows Wang and Manning, "Baselines and Bigrams" (2012). An n-gram's ratio measures how much more likely it
is in toxic documents than in others. Scaling by it biases the regularised regression towards n-grams that naive Bayes
finds informative, while still accounting for correlation between overlapping n-grams. Features use only the text.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, lit, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from ebbtide.llm.batches import (
    split_into_chunks,
    map_chunks,
    broadcast_with_worker_cache,
    make_text_udf,
)
from ebbtide.llm.folding import NormalizedTexts, normalize_texts
from ebbtide.llm.frames import materialize, sanitize_text
from ebbtide.operators.arrow import register_pickle_by_value
from ebbtide.storage.folder import HadoopFolder

NGRAM_SIZES = range(3, 7)
HASH_BITS = 21

_NUM_BUCKET_RANGES = 32
_SMOOTHING = 2.0
# Minimum log-likelihood ratio for an n-gram to be selected as a feature; about one in 15,000 reaches it by chance.
_MIN_EVIDENCE = 8.0
# Keep this many top features even below the threshold, which a few dozen examples are too few to reach.
_MIN_FEATURES = 128
_FIT_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """The hash ``buckets`` of the selected n-gram features, with their log-count ``ratios`` and fitted ``weights``."""

    buckets: list[int]
    ratios: list[float]
    weights: list[float]
    intercept: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 200_000,
        max_features: int = 4096,
        seed: int = 0,
    ) -> ToxicityModel:
        """Train on the documents that ``labels`` marks as ``toxic`` (1) or not (0).

        Labels are limited to a seeded sample of ``max_rows`` documents, so that they can be broadcast and the corpus
        is never shuffled. Null ids and labels are ignored. Identical texts are deduplicated, and a document or text
        with conflicting labels is treated as toxic. Unless both classes are present, the model predicts a constant:
        the smoothed fraction of toxic examples, which is below 0.5 for an empty training set.
        """
        doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
        doc_labels = doc_labels.agg(
            F.max(col("toxic").cast("boolean")).alias("is_toxic")
        )
        sample = doc_labels.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
            max_rows
        )
        labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
            broadcast(sample), "doc_id"
        )
        examples = materialize(
            labelled.groupBy("text").agg(
                F.max("is_toxic").cast("double").alias("label")
            )
        )
        num_examples, num_toxic = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        baseline = cls(
            [],
            [],
            [],
            math.log((num_toxic + 1) / (max(num_examples, 1) - num_toxic + 1)),
        )
        if num_toxic in (0, num_examples):
            return baseline
        buckets, ratios = _select_ngram_features(examples, max_features)
        return (
            replace(baseline, buckets=buckets, ratios=ratios)._fitted(
                examples, num_examples
            )
            if buckets
            else baseline
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        return cls(**json.loads(HadoopFolder(spark, path).read_text("model.json")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a directory that does not already contain one."""
        HadoopFolder(spark, path).publish_text("model.json", json.dumps(asdict(self)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 for each full text, and ``predicted``, which is 1 if the score is at least 0.5.

        The score depends only on the text, so ids may be null or duplicated. Null or empty text has no n-grams and
        is scored by the intercept alone. No shuffle is required.
        """
        get_vectorizer = broadcast_with_worker_cache(
            docs.sparkSession, NgramVectorizer, self.buckets, self.ratios
        )
        weights = np.array(self.weights)
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> pa.Array:
            rows, columns, values = get_vectorizer().of(texts.to_pylist())
            logits = intercept + np.bincount(
                rows, values * weights[columns], minlength=len(texts)
            )
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        scored = docs.withColumn(
            "score", make_text_udf(predict_proba, "double")(sanitize_text())
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def _fitted(self, examples: DataFrame, num_examples: int) -> ToxicityModel:
        get_vectorizer = broadcast_with_worker_cache(
            examples.sparkSession, NgramVectorizer, self.buckets, self.ratios
        )
        num_features = len(self.buckets)

        def vectorize(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, columns, values = get_vectorizer().of(batch["text"].to_pylist())
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            vector_fields = {
                "type": np.zeros(batch.num_rows, np.int8),
                "size": np.full(batch.num_rows, num_features, np.int32),
                "indices": pa.ListArray.from_arrays(bounds, columns.astype(np.int32)),
                "values": pa.ListArray.from_arrays(bounds, values),
            }
            return pa.record_batch(
                {
                    "label": batch["label"],
                    "features": pa.record_batch(vector_fields).to_struct_array(),
                }
            )

        schema = StructType(
            [StructField("label", DoubleType()), StructField("features", VectorUDT())]
        )
        train_df = materialize(
            map_chunks(examples, "text", vectorize, schema)
        ).coalesce(math.ceil(num_examples / _FIT_ROWS_PER_TASK))
        # Standardising the features would undo the log-count ratio scaling.
        lr_model = LogisticRegression(
            regParam=1 / num_examples, standardization=False, maxIter=60, tol=1e-4
        ).fit(train_df)
        return replace(
            self,
            weights=lr_model.coefficients.toArray().tolist(),
            intercept=lr_model.intercept,
        )


class NgramVectorizer:
    """Converts texts to sparse vectors of ``log(1 + count) * ratio``, with square-root length normalisation."""

    def __init__(self, buckets: Sequence[int], ratios: Sequence[float]) -> None:
        self._ratios = np.array(ratios)
        self._columns = np.full(1 << HASH_BITS, -1, np.int32)
        self._columns[list(buckets)] = np.arange(len(buckets))
        self._is_feature = self._columns >= 0

    def of(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature matrix in COO format (rows, columns, values), sorted by row and column."""
        normalized = normalize_texts(texts)
        entry_keys = []
        for size, buckets in hash_ngrams(normalized):
            starts = np.flatnonzero(self._is_feature[buckets])
            rows = np.searchsorted(normalized.bounds, starts, side="right") - 1
            entry_keys.append(
                (rows << 32 | self._columns[buckets[starts]])[
                    starts + size <= normalized.bounds[rows + 1]
                ]
            )
        entry_keys, counts = np.unique(np.concatenate(entry_keys), return_counts=True)
        rows = entry_keys >> 32
        columns = entry_keys & 0xFFFFFFFF
        length_norms = np.sqrt(1 + np.diff(normalized.bounds) / 1000)
        return (
            rows,
            columns,
            np.log1p(counts) * self._ratios[columns] / length_norms[rows],
        )


def hash_ngrams(normalized: NormalizedTexts) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with the hash bucket of the n-gram starting at each position of the normalised texts."""
    hashes = np.zeros(len(normalized.codes) + 1, np.uint32)
    for size in range(1, NGRAM_SIZES.stop):
        hashes = (hashes[:-1] + normalized.codes[size - 1 :]) * 0x9E3779B1
        if size in NGRAM_SIZES:
            yield size, hashes >> (32 - HASH_BITS)


def _select_ngram_features(
    examples: DataFrame, max_features: int
) -> tuple[list[int], list[float]]:
    """Return the buckets whose counts differ most significantly between classes, and their log-count ratios."""
    register_pickle_by_value()
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "slab bigint, counts binary, totals array<bigint>"
    )
    counts_by_range = partial_counts.repartition("slab").sortWithinPartitions("slab")
    bucket_scores = counts_by_range.mapInArrow(
        _score_buckets, "bucket bigint, evidence double, ratio double"
    )
    top_buckets = (
        bucket_scores.orderBy(desc("evidence"), "bucket").limit(max_features).collect()
    )
    selected = [
        row
        for rank, row in enumerate(top_buckets)
        if rank < _MIN_FEATURES or row.evidence >= _MIN_EVIDENCE
    ]
    return [row.bucket for row in selected], [row.ratio for row in selected]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each bucket's document frequency per class within a partition, emitting one row per bucket range."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in (
        input_batch[chunk]
        for input_batch in batches
        for chunk in split_into_chunks(input_batch["text"])
    ):
        normalized = normalize_texts(batch["text"].to_pylist())
        ngrams = list(hash_ngrams(normalized))
        for label, (start, stop) in zip(
            batch["label"].to_pylist(), pairwise(normalized.bounds.tolist())
        ):
            doc_buckets = [
                buckets[start : max(stop - size + 1, start)] for size, buckets in ngrams
            ]
            # Fancy indexing increments a repeated index only once, so each bucket counts once per document.
            counts[int(label)][np.concatenate(doc_buckets, dtype=np.intp)] += 1
    compressed_counts = [
        pa.compress(block.tobytes(), "zstd", asbytes=True)
        for block in np.split(counts, _NUM_BUCKET_RANGES, axis=1)
    ]
    yield pa.record_batch(
        {
            "slab": np.arange(_NUM_BUCKET_RANGES),
            "counts": compressed_counts,
            "totals": [counts.sum(axis=1)] * _NUM_BUCKET_RANGES,
        }
    )


def _score_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts per bucket range and compute each non-empty bucket's log-likelihood and log-count ratios."""
    for range_id, partials in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("slab")
    ):
        counts = np.zeros((2, (1 << HASH_BITS) // _NUM_BUCKET_RANGES), np.int32)
        totals = np.zeros(2, np.int64)
        for row in partials:
            counts += np.frombuffer(
                pa.decompress(row["counts"], counts.nbytes, "zstd"), np.int32
            ).reshape(2, -1)
            totals += row["totals"]
        if totals.all():
            nonzero_indices = np.flatnonzero(counts.any(axis=0))
            class_shares = (totals / totals.sum())[:, None]
            buckets = range_id * counts.shape[1] + nonzero_indices
            counts = counts[:, nonzero_indices]
            log_likelihood_ratio = (
                counts
                * np.log(np.maximum(counts, 1) / (counts.sum(axis=0) * class_shares))
            ).sum(axis=0)
            clean_freq, toxic_freq = (counts + _SMOOTHING * class_shares) / class_shares
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "evidence": log_likelihood_ratio,
                    "ratio": np.log(toxic_freq / clean_freq),
                }
            )
