"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1998).

Texts are normalized to lowercase letters, with each run of other characters collapsed to one
space. The predicted language is the one whose model has the lowest cross-entropy (bits per
character). A text is rejected if that cross-entropy is far above the language's typical value.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    right,
    row_number,
    xxhash64,
)

from bindery.functions.columns import ColumnLike
from bindery.llm.batches import sizes_to_offsets, split_batches_by_bytes
from bindery.llm.corpus import pack_rows
from bindery.llm.joins import lookup_join
from bindery.session import apply_required_settings
from bindery.sources.scratch import WriteResult, materialize, stage

UNDETERMINED = "und"

_SLICE_BYTES = 1 << 20
_GRAMS_PER_STEP = 1 << 21
_SPACE, _START = ord(" "), ord("^")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Roughly the number of Unicode letters; they share the probability mass for unseen characters.
_ALPHABET_SIZE = 150_000
_CALIBRATION_INTERVAL = 4
# The text length at which sampling noise and topic add equal variance to bits per character.
_MIN_RELIABLE_LENGTH = 200


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language models.

    ``sample_rows`` caps the distinct texts per language; every fourth is held out for calibration.
    If the models have more than ``max_grams`` n-grams in total, the rarest are pruned and their
    probability mass goes to the lower orders, which bounds task memory. The rejection threshold is
    the value exceeded by a ``false_rejection`` fraction of the calibration texts, with a floor of
    ``min_margin`` bits.
    """

    order: int = 4
    sample_rows: int = 1_000
    max_grams: int = 2_000_000
    false_rejection: float = 0.001
    min_margin: float = 1.0


@dataclass(frozen=True)
class _SortedHashLookup:
    """Lookup table from string hash to value, stored as two parallel arrays sorted by hash."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, strings: Sequence[str], values: np.ndarray, width: int
    ) -> _SortedHashLookup:
        keys = _hash_code_points(
            np.array(strings, f"U{width}").view(np.uint32).reshape(-1, width)
        )
        sort_indices = np.argsort(keys)
        return cls(keys[sort_indices], values[sort_indices])

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model for one language.

    ``shares`` holds each n-gram's discounted probability, and ``leftovers`` holds each context's
    backoff weight.
    """

    lang: str
    shares: _SortedHashLookup
    leftovers: _SortedHashLookup
    typical_bits: float = 0.0

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last code point, given its context."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for start in reversed(range(ngrams.shape[1])):
            discounted = self.shares.get(_hash_code_points(ngrams[:, start:]), 0.0)
            probability = (
                discounted
                + self.leftovers.get(_hash_code_points(ngrams[:, start:-1]), 1.0)
                * probability
            )
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one character model per language and a rejection threshold."""

    order: int
    models: tuple[CharacterModel, ...]
    max_excess: float = 0.0

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> LanguageIdentifier:
        """Train an identifier using only the ``text`` and ``lang`` columns.

        Texts are deduplicated, and rows with no letters or no language label are ignored. Empty
        input produces an identifier with no models.
        """
        sample = materialize(_sample_per_language(docs, settings.sample_rows))
        models = _train_models(
            sample.where(col("place") % _CALIBRATION_INTERVAL != 0), settings
        )
        return cls(settings.order, models)._calibrated(sample, settings)

    def predict(self, text: ColumnLike) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``rejected``, ``bits`` and ``length``.

        ``bits`` is per character. ``score``, from 0 to 1, is the confidence in the prediction
        relative to the other languages and to rejection. Ties go to the first language in code
        point order. Null texts, texts with no letters, and all texts if there are no models, are
        rejected as ``und`` with score 0. Long texts are processed in full, in bounded batches.
        """
        models = self.models
        order = self.order
        max_excess = self.max_excess

        @arrow_udf(
            "lang_pred string, score double, rejected boolean, bits double, length long"
        )
        def identify(texts: pa.Array) -> pa.Array:
            batches = split_batches_by_bytes(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            )
            predictions = [
                _classify_texts(batch["text"], models, order, max_excess)
                for batch in batches
            ]
            return pa.concat_arrays(predictions)

        return identify(text)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the :meth:`predict` fields for each row.

        Rows with null or duplicate ids are kept.
        """
        predictions = docs.select("doc_id", self.predict("text").alias("found"))
        return predictions.select("doc_id", "found.*")

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose text is in one of the trained languages, unchanged."""
        packed = pack_rows(docs, self.predict("text")["rejected"].alias("rejected"))
        return packed.where("NOT rejected").select("row.*")

    def _calibrated(
        self, sample: DataFrame, settings: LanguageSettings
    ) -> LanguageIdentifier:
        """Calibrate each language's typical cross-entropy and the rejection threshold.

        A language with too few texts for a holdout set is calibrated on training data instead.
        """
        prediction = self.predict("text").alias("found")
        is_holdout = (col("place") % _CALIBRATION_INTERVAL == 0).alias("kept_back")
        scored = sample.where(is_holdout | (col("place") == 1)).select(
            "lang", is_holdout, prediction
        )
        scored = scored.select(
            "lang", "kept_back", "found.bits", "found.length"
        ).toArrow()
        scored = scored.to_pandas().dropna()
        scored = scored[
            scored.kept_back == scored.groupby("lang").kept_back.transform("max")
        ]
        if scored.empty:
            return self

        median_bits = scored.groupby("lang").bits.median()
        excess = _excess_bits_per_char(
            scored.bits, scored.lang.map(median_bits), scored.length
        )
        threshold = max(
            settings.min_margin, excess.quantile(1 - settings.false_rejection)
        )
        models = (
            replace(model, typical_bits=median_bits.get(model.lang, median_bits.max()))
            for model in self.models
        )
        return replace(self, models=tuple(models), max_excess=threshold)


def _sample_per_language(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, selected and ranked by hash.

    Most rows are filtered out during the scan so that a large language does not overload one task.
    The sampling rate uses the distinct count: duplicates share a hash, and must not lower the rate
    for other texts.
    """
    has_letter = col("text").rlike(r"\p{L}")
    labelled = docs.select("lang", "text").where(isnotnull("lang") & has_letter)
    rate = 2 * sample_size / approx_count_distinct("text")
    rates = stage(labelled.groupBy("lang").agg(rate.alias("chance")))
    scaled_hash = xxhash64("text") / 2.0**64 + 0.5
    sampled = (
        lookup_join(labelled, rates, ["lang"])
        .where(scaled_hash <= col("chance"))
        .drop("chance")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(scaled_hash, "text"))
    return (
        sampled.distinct().withColumn("place", rank).where(col("place") <= sample_size)
    )


def _train_models(
    sample: DataFrame, settings: LanguageSettings
) -> tuple[CharacterModel, ...]:
    order = settings.order
    ngrams = stage(
        _compute_discounted_probabilities(
            materialize(_count_ngrams(sample, order)), order
        )
    )
    ngrams = ngrams.rows.where(
        col("count") > _find_pruning_threshold(ngrams, settings.max_grams)
    )
    table = ngrams.select("lang", "gram", "context", "share").toArrow().sort_by("gram")

    def build_model(lang: str) -> CharacterModel:
        lang_ngrams = table.filter(pc.field("lang") == lang)
        context_totals = lang_ngrams.group_by("context", use_threads=False).aggregate(
            [("share", "sum")]
        )
        backoff_weights = 1 - context_totals["share_sum"].to_numpy()
        return CharacterModel(
            lang,
            _SortedHashLookup.of(
                lang_ngrams["gram"].to_pylist(), lang_ngrams["share"].to_numpy(), order
            ),
            _SortedHashLookup.of(
                context_totals["context"].to_pylist(), backoff_weights, order
            ),
        )

    return tuple(map(build_model, sorted(table["lang"].unique().to_pylist())))


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            for lang in batch["lang"].unique():
                code_points, _, _ = _normalize_texts(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                for _, ngrams, inverse in _iter_distinct_ngrams(code_points, order):
                    strings = pa.array(ngrams.view(f"U{order}").ravel())
                    columns = [
                        pa.repeat(lang, len(ngrams)),
                        strings,
                        np.bincount(inverse),
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    partial_counts = sample.select("lang", "text").mapInArrow(
        count_partition, "lang string, gram string, count long"
    )
    valid_counts = partial_counts.where(~col("gram").endswith(chr(_START)))
    return valid_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _compute_discounted_probabilities(
    top_order_counts: DataFrame, order: int
) -> DataFrame:
    """Compute each n-gram's probability given its context, with absolute discounting.

    Lower orders use continuation counts: the number of distinct characters preceding the n-gram.
    """
    apply_required_settings(top_order_counts.sparkSession)
    continuation_counts = (
        top_order_counts.groupBy("lang", right("gram", lit(length)).alias("gram")).agg(
            count_distinct(right("gram", lit(length + 1))).alias("count")
        )
        for length in range(1, order)
    )
    ngrams = materialize(
        reduce(DataFrame.unionByName, continuation_counts, top_order_counts).selectExpr(
            "*", "length(gram) AS length", "left(gram, length(gram) - 1) AS context"
        )
    )
    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    discounts = ngrams.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    # Window partitions are bounded: a context has at most one row per letter.
    context_total = F.sum("count").over(Window.partitionBy("lang", "context"))
    probability = (col("count") - col("discount")) / context_total
    return lookup_join(ngrams, stage(discounts), ["lang", "length"]).withColumn(
        "share", probability
    )


def _find_pruning_threshold(ngrams: WriteResult, max_ngrams: int) -> int:
    """Return the smallest count that at most ``max_ngrams`` n-grams exceed."""
    if ngrams.count <= max_ngrams:
        return 0
    histogram = ngrams.rows.groupBy("count").agg(count("*").alias("grams"))
    running_total = F.sum("grams").over(Window.orderBy(desc("count")))
    over_limit = histogram.select(
        "count", (running_total > max_ngrams).alias("over")
    ).where("over")
    return over_limit.agg(F.max("count")).first()[0]


def _hash_code_points(rows: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Trailing zero padding does not affect the hash."""
    hashes = np.zeros(len(rows), np.uint64)
    for position in range(rows.shape[1]):
        hashes += rows[:, position] * np.uint64(
            pow(_HASH_MULTIPLIER, position + 1, 2**64)
        )
    return hashes


def _normalize_texts(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized code points, the text offsets, and a mask of texts with a letter.

    Each text begins with ``order - 1`` start markers and ends with a space.
    """
    padded = [f"{'':{order - 1}}{text or ''} " for text in texts.to_pylist()]
    raw = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    starts = sizes_to_offsets([len(text) for text in padded])[:-1]

    char_map = np.full(raw.max() + 1, _SPACE, np.uint32)
    is_letter = np.zeros(raw.max() + 1, bool)
    for code in pd.unique(raw):
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            char_map[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    code_points = char_map[raw]
    code_points[starts[:, None] + np.arange(order - 1)] = _START
    keep_mask = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
    keep_mask[starts] = True
    offsets = sizes_to_offsets(np.add.reduceat(keep_mask, starts))
    return (
        code_points.compress(keep_mask),
        offsets,
        np.logical_or.reduceat(is_letter[raw], starts),
    )


def _iter_distinct_ngrams(
    code_points: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start offset, distinct n-grams and inverse indices of each bounded batch."""
    windows = sliding_window_view(code_points, order)
    for start in range(0, len(windows), _GRAMS_PER_STEP):
        batch = windows[start : start + _GRAMS_PER_STEP]
        inverse, unique_hashes = pd.factorize(
            _hash_code_points(batch), size_hint=1 << 15
        )
        unique_indices = np.empty(len(unique_hashes), np.intp)
        unique_indices[inverse] = np.arange(len(batch))
        yield start, batch[unique_indices], inverse


def _excess_bits_per_char(
    bits: np.ndarray, typical_bits: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Return bits per character above the language's typical value, scaled down for short texts."""
    return (bits - typical_bits) / np.sqrt(1 + _MIN_RELIABLE_LENGTH / length)


def _classify_texts(
    texts: pa.Array, models: Sequence[CharacterModel], order: int, max_excess: float
) -> pa.StructArray:
    code_points, offsets, has_letter = _normalize_texts(texts, order)
    length = np.diff(offsets) - (order - 1)
    # The last row is the undetermined fallback, selected only when no model applies.
    costs = np.zeros((len(models) + 1, len(texts)))
    for start, ngrams, inverse in _iter_distinct_ngrams(code_points, order):
        batch_offsets = (offsets - start).clip(0, len(inverse))
        text_indices = np.flatnonzero(np.diff(batch_offsets))
        for model, cost in zip(models, costs):
            bits = model.bits(ngrams) * (ngrams[:, -1] != _START)
            cost[text_indices] += np.add.reduceat(
                bits[inverse], batch_offsets[text_indices]
            )
    entropies = costs / length
    entropies[-1] = np.where(has_letter & bool(models), np.inf, 0)

    best = entropies.argmin(axis=0)
    bits = entropies.min(axis=0)
    is_known = best < len(models)
    excess = _excess_bits_per_char(
        bits, np.array([*(model.typical_bits for model in models), 0])[best], length
    )
    # Characters are strongly correlated, so evidence scales with the square root of the length.
    margins = np.vstack([entropies[:-1] - bits, max_excess - excess]) * np.sqrt(length)
    fields = {
        "lang_pred": pa.array([*(model.lang for model in models), UNDETERMINED]).take(
            best
        ),
        "score": is_known
        * np.exp2(-np.logaddexp2.reduce(-margins, axis=0).clip(min=0)),
        "rejected": ~is_known | (excess > max_excess),
        "bits": pa.array(bits, mask=~is_known),
        "length": length,
    }
    return pa.record_batch(fields).to_struct_array()
