"""Classify toxicity by comparing how well a text compresses with toxic and non-toxic zstd dictionaries.

Each window of a text is compressed with both dictionaries. The text's gain is the maximum number of bytes the toxic
dictionary saves on any window. A logistic curve fitted on held-out documents converts the gain to a probability.

Toxic and non-toxic text differ in only a few words, and on raw bytes that signal is lost among spurious substring
matches. Each word and its stem are therefore encoded as fixed-width hash codes, so zstd matches whole words. The
dictionaries are trained discriminatively: both contain the common words, and each adds the words typical of its class.
Words are runs of letters and digits, so scripts without spaces should be segmented first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.llm.arrays import iter_with_memory_release
from brookmill.llm.frames import configure_arrow_batch_size
from brookmill.session import materialize, materialize_with_count
from brookmill.skew import repartition_small_input, lookup_join

NUM_FOLDS = 5
MAX_BROADCAST_LABELS = 1_000_000

_CLASSES = (0, 1)
_STEM_BYTES = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
_NORMALIZED_TEXT = r"CAST(regexp_replace(lower(nvl(text, '')), r'[^\x00-\x7F](?<=[\p{P}\p{Z}])', ' ') AS BINARY)"
# zstd stores a window uncompressed unless it saves several bytes. This suffix clears that threshold, so any additional
# match shows up in the compressed size.
_COMPRESSIBLE_SUFFIX = bytes(48)


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for `train_toxicity_model`.

    Attributes:
        max_documents_per_class: Maximum number of documents per label, sampled by hash, for training the dictionaries.
            Calibration uses all labeled documents.
        vocabulary: Number of the sample's most frequent hash codes to consider for the dictionaries.
        common_codes: Number of frequent hash codes shared by both dictionaries.
        min_lift: Minimum ratio of a code's frequency in one class to the other for it to count as discriminative.
        window_words: Number of words in each compression window.
    """

    max_documents_per_class: int = 20_000
    vocabulary: int = 100_000
    common_codes: int = 512
    min_lift: float = 50.0
    window_words: int = 64


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the non-toxic (`ordinary`) and toxic zstd dictionaries."""

    ordinary: bytes
    toxic: bytes
    window_words: int

    def gain_meter(self) -> Callable[[np.ndarray], int]:
        """Return a function that computes a text's gain from its `hash_words` output, or 0 if it has no words."""
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=21,
            hash_log=17,
            chain_log=17,
            search_log=3,
            min_match=4,
        )
        compress_non_toxic, compress_toxic = (
            self._compressor(content, params).compress
            for content in (self.ordinary, self.toxic)
        )

        def compute_gain(codes: np.ndarray) -> int:
            starts = range(0, len(codes), self.window_words)
            windows = (
                codes[start : start + self.window_words].tobytes()
                + _COMPRESSIBLE_SUFFIX
                for start in starts
            )
            return max(
                (
                    len(compress_non_toxic(window)) - len(compress_toxic(window))
                    for window in windows
                ),
                default=0,
            )

        return compute_gain

    @staticmethod
    def _compressor(
        content: bytes, params: zstandard.ZstdCompressionParameters
    ) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries and the linear coefficients that map a compression gain to the log-odds of toxicity."""

    dictionaries: CompressionDictionaries
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Append a `toxicity` column with the probability that `text` is toxic, replacing any column of that name.

        Each row is scored independently on its full text, with no shuffle, so duplicate rows get the same score.
        Null and empty texts are scored with a gain of 0.
        """
        configure_arrow_batch_size(docs.sparkSession)
        dictionaries = self.dictionaries

        @F.arrow_udf("int")
        def compute_gain_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compute_gain = dictionaries.gain_meter()
            for texts in iter_with_memory_release(batches):
                yield pa.array(
                    [compute_gain(hash_words(text.as_py())) for text in texts],
                    pa.int32(),
                )

        # Mark the UDF nondeterministic so Spark does not evaluate it again when filtering on the score.
        log_odds = (
            compute_gain_udf.asNondeterministic()(F.expr(_NORMALIZED_TEXT)) * self.slope
            + self.intercept
        )
        return docs.drop("toxicity").withColumn("toxicity", 1 / (1 + F.exp(-log_odds)))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, with their columns unchanged."""
        wrapped = docs.select("text", F.struct("*").alias("row"))
        return self.score(wrapped).filter(F.col("toxicity") < threshold).select("row.*")


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the `text` of the `docs` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Null ids and other label values are ignored, and an id with both labels is treated as toxic. Exact duplicates and
    most near duplicates are counted once. If either class is missing, the model scores every text as approximately 0.
    """
    configure_arrow_batch_size(docs.sparkSession)
    valid_labels, label_count = materialize_with_count(
        labels.selectExpr("doc_id", "CAST(toxic AS INT) AS toxic")
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) AS toxic"))
    )
    texts = docs.select("doc_id", "text")
    non_toxic_sample, toxic_sample = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_documents_per_class)
        for label in _CLASSES
    )
    code_counts = _CodeCounts.of(
        repartition_small_input(
            texts.join(F.broadcast(non_toxic_sample.union(toxic_sample)), "doc_id")
        ),
        config,
    )

    if label_count <= MAX_BROADCAST_LABELS:
        labeled_docs = texts.join(F.broadcast(valid_labels), "doc_id")
    else:
        labeled_docs = lookup_join(texts, valid_labels, ["doc_id"], "inner")
    fold_dictionaries = [
        code_counts.dictionaries(config, np.arange(NUM_FOLDS) != fold)
        for fold in range(NUM_FOLDS)
    ]
    coefficients = _fit_platt_scaling(
        _compute_holdout_gains(repartition_small_input(labeled_docs), fold_dictionaries)
    )
    return ToxicityModel(
        code_counts.dictionaries(config, np.ones(NUM_FOLDS, bool)), *coefficients
    )


def hash_words(text: bytes) -> np.ndarray:
    """Return a row of two 64-bit hash codes per word: one for its stem, and one for its length, prefix and suffix."""
    in_word = np.frombuffer(b"\0" + text.translate(_IS_WORD_BYTE) + b"\0", bool)
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    uint64_view = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    lengths = (ends - starts).astype(np.uint64)

    def read_bytes(offsets: np.ndarray, max_bytes: int) -> np.ndarray:
        return uint64_view[offsets] << 8 * (8 - np.minimum(lengths, max_bytes))

    word_hashes = (
        _mix_hash(read_bytes(starts, 8))
        + read_bytes(np.maximum(starts, ends - 8), 8)
        + lengths
    )
    return _mix_hash(
        _mix_hash(np.column_stack([read_bytes(starts, _STEM_BYTES), word_hashes]))
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 32) * _HASH_MULTIPLIER


def _compute_minhash(codes: np.ndarray) -> int:
    """Return a MinHash over word trigrams, which is shared by exact duplicates and most near duplicates."""
    word_hashes = codes[:, 1]
    trigram_hashes = _mix_hash(
        _mix_hash(_mix_hash(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:]
    )
    return int(trigram_hashes.min() if len(trigram_hashes) else word_hashes.sum()) >> 1


@dataclass(frozen=True)
class _CodeCounts:
    """Frequent `codes`, their document frequencies `holding[code, label, fold]` and totals `documents[label, fold]`."""

    codes: np.ndarray
    holding: np.ndarray
    documents: np.ndarray

    @classmethod
    def of(cls, sample: DataFrame, config: TrainingConfig) -> _CodeCounts:
        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_with_memory_release(batches):
                doc_hashes = (hash_words(text.as_py()) for text in batch["text"])
                signatures, codes = zip(
                    *(
                        (_compute_minhash(hashes), np.unique(hashes).view(np.int64))
                        for hashes in doc_hashes
                    )
                )
                yield pa.record_batch(
                    {"toxic": batch["toxic"], "signature": signatures, "codes": codes}
                )

        encoded_docs = materialize(
            sample.selectExpr("toxic", f"{_NORMALIZED_TEXT} AS text")
            .mapInArrow(
                encode_batches, "toxic INT, signature BIGINT, codes ARRAY<BIGINT>"
            )
            .groupBy("toxic", "signature")
            .agg(F.expr("min(codes) AS codes"))
            .selectExpr(
                f"toxic * {NUM_FOLDS} + signature % {NUM_FOLDS} AS cell", "codes"
            )
        )
        count_exprs = [
            f"count_if(cell = {cell})" for cell in range(len(_CLASSES) * NUM_FOLDS)
        ]
        doc_counts = np.array(encoded_docs.selectExpr(*count_exprs).first()).reshape(
            -1, NUM_FOLDS
        )
        class_rates = [
            F.expr(
                f"count_if(cell DIV {NUM_FOLDS} = {label}) / {max(doc_counts[label].sum(), 1)}"
            )
            for label in _CLASSES
        ]
        frequent_codes = (
            encoded_docs.selectExpr("cell", "explode(codes) AS code")
            .groupBy("code")
            .agg(
                F.array(*map(F.expr, count_exprs)).alias("holding"),
                F.greatest(*class_rates).alias("share"),
            )
            .orderBy(F.desc("share"), "code")
            .limit(config.vocabulary)
            .toArrow()
        )
        doc_freqs = (
            frequent_codes["holding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(_CLASSES), NUM_FOLDS)
        )
        return cls(frequent_codes["code"].to_numpy(), doc_freqs, doc_counts)

    def dictionaries(
        self, config: TrainingConfig, fold_mask: np.ndarray
    ) -> CompressionDictionaries:
        """Train both dictionaries on the folds selected by `fold_mask`."""
        doc_freqs = self.holding[:, :, fold_mask].sum(axis=2)
        doc_counts = np.maximum(self.documents[:, fold_mask].sum(axis=1), 1)
        rates = doc_freqs / doc_counts
        pooled_rates = doc_freqs.sum(axis=1, keepdims=True) / doc_counts.sum()
        # Log-likelihood ratio of per-class rates versus a pooled rate. The threshold increases with the sample size.
        llr = (
            doc_freqs
            * np.log(
                np.divide(
                    rates, pooled_rates, out=np.ones(rates.shape), where=doc_freqs > 0
                )
            )
        ).sum(axis=1)
        is_discriminative = (rates >= config.min_lift * rates[:, ::-1]) & (
            llr >= np.log(doc_counts.sum())
        )[:, None]

        frequency_order = np.argsort(-pooled_rates[:, 0], kind="stable")
        is_neutral = ~is_discriminative.any(axis=1) & doc_freqs.any(axis=1)
        common_suffix = self.codes[
            frequency_order[is_neutral[frequency_order]][: config.common_codes][::-1]
        ].tobytes()
        # Equal lengths and a shared suffix ensure that matching a common word costs the same with both dictionaries.
        length = 8 * (1 + is_discriminative.sum(axis=0).max()) + len(common_suffix)
        contents = (
            (
                self.codes[is_discriminative[:, label]][::-1].tobytes() + common_suffix
            ).rjust(length)
            for label in _CLASSES
        )
        return CompressionDictionaries(*contents, config.window_words)


def _compute_holdout_gains(
    labeled_docs: DataFrame, fold_dictionaries: list[CompressionDictionaries]
) -> np.ndarray:
    """Return a histogram of (gain, label, text count) rows, scoring each text with dictionaries that exclude its fold.

    Gains are bounded by the window size in bytes, so the histogram is small enough to collect.
    """

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain_fns = [dictionaries.gain_meter() for dictionaries in fold_dictionaries]
        for batch in iter_with_memory_release(batches):
            signatures, gains = [], []
            for text in batch["text"]:
                codes = hash_words(text.as_py())
                signatures.append(_compute_minhash(codes))
                gains.append(gain_fns[signatures[-1] % NUM_FOLDS](codes))
            yield pa.record_batch(
                {"toxic": batch["toxic"], "signature": signatures, "gain": gains}
            )

    histogram = (
        labeled_docs.selectExpr("toxic", f"{_NORMALIZED_TEXT} AS text")
        .mapInArrow(compute_gains, "toxic INT, signature BIGINT, gain BIGINT")
        .groupBy("gain", "toxic")
        .agg(F.count_distinct("signature"))
    )
    return np.array(sorted(histogram.collect()), float).reshape(-1, 3)


def _fit_platt_scaling(histogram: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept. Label smoothing keeps the fit finite on separable data."""
    gains, labels, counts = histogram.T
    toxic_count = counts @ labels
    non_toxic_count = counts @ (1 - labels)
    if not (toxic_count and non_toxic_count):
        return 0.0, -30.0
    targets = np.where(
        labels == 1, (toxic_count + 1) / (toxic_count + 2), 1 / (non_toxic_count + 2)
    )
    features = np.column_stack([gains, np.ones(len(gains))])

    def log_loss(weights: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    prior = weights = np.array([0, np.log(toxic_count / non_toxic_count)])
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, features.T @ (counts * (targets - probabilities))
        )
        weights = min(
            (weights + newton_step / 2**halvings for halvings in range(20)),
            key=log_loss,
        )
    slope, intercept = weights if weights[0] > 0 else prior
    return float(slope), float(intercept)
