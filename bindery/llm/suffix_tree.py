"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is the add-one smoothed unigram distribution of the training tokens. The other nodes are
contexts of up to ``depth`` words whose next-token distribution differs from that of their suffix.
Each token is scored using the longest preceding context found in the tree.

The tree grows with the corpus, so counting, smoothing and pruning all run on DataFrames. For
scoring, a bounded number of the most frequent (hot) entries is broadcast. Keys that may match the
remaining (rare) entries are shuffled as arrays to their hash bucket and looked up there. Matches
are pre-aggregated per text before being shuffled back.

Words and n-grams are identified by a 64-bit hash, their ``key``. An n-gram's ``context`` is the
key of all but its last word, and its ``suffix`` is the key of all but its first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log,
    log10,
    log2,
    rint,
    when,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from bindery.llm.batches import HASH_SEED, sizes_to_offsets, split_batches_by_bytes
from bindery.llm.joins import lookup_join
from bindery.llm.key_filter import KeyFilter
from bindery.session import arrow_batches_of, shuffles_released
from bindery.sources.scratch import (
    WriteResult,
    materialize,
    new_scratch_path,
    scratch_scope,
    stage,
    write_parquet,
)

MAX_HOT_ENTRIES_SETTING = "spark.bindery.llm.maxHotTreeEntries"
DEFAULT_MAX_HOT_ENTRIES = 1_000_000

_SLICE_BYTES = 4 << 20
# Scoring allocates arrays over ten times the size of the text, so each slice is scored in chunks.
_PIECE_BYTES = 512 << 10
_TOKENS_PER_BUCKET = 500_000
_BUCKETS_PER_PARTITION = 4
_TEXTS_PER_BUCKET = 100_000
_SUMS_HELD = 500_000
_RARE_SUM_COLUMNS = ("rare_known", "rare_logs", "rare_gain")
_MAX_SHORT_WORD_BYTES = 16
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_ROWS_PER_TASK = 1 << 33
_LOG_UNIT = 2.0**-34
_MASS_UNIT = 2.0**-56


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for training a suffix tree.

    An n-gram is a candidate if it occurs at least ``min_count`` times, regardless of corpus size.
    Each next-token count of a context is reduced by ``discount`` and smoothed with ``prior_weight``
    pseudo-counts from its suffix's distribution. A context is retained if its count times its
    Kullback-Leibler divergence from that suffix exceeds ``min_divergence`` nats per listed token.
    """

    depth: int = 3
    min_count: int = 3
    discount: float = 1.5
    prior_weight: float = 20.0
    min_divergence: float = 1.0

    def __post_init__(self):
        if not 0 < self.discount < self.min_count:
            raise ValueError("discount must be above 0 and below min_count")


@dataclass(frozen=True)
class SuffixTree:
    """A trained suffix tree. Texts are tokenized into ASCII-lowercased words plus an end token.

    ``entries`` holds the ``key`` and ``count`` of every word (``is_word``), retained context and
    n-gram listed under one. Each occurrence adds its ``gain`` to a text's log10 probability.
    """

    entries: WriteResult
    depth: int
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> SuffixTree:
        """Train on ``text`` level by level, counting n-grams with a frequent context and suffix.

        A null or empty text counts as a single end token, and duplicate rows are all counted.
        Empty input yields an empty vocabulary, and the tree assigns probability 1 to every text.
        """
        spark = docs.sparkSession
        texts = docs.select("text")
        path = new_scratch_path(spark)
        with scratch_scope(spark), shuffles_released(spark), arrow_batches_of(
            spark, _SLICE_BYTES
        ):
            vocabulary = stage(_count_words(texts), tokens=F.sum("count"))
            num_tokens = vocabulary.metrics["tokens"] or 0
            unigram_prob = (col("count") + 1) / (num_tokens + vocabulary.count + 1)
            frequent_words = vocabulary.rows.where(col("count") >= settings.min_count)
            null_suffix = lit(None).cast("bigint")
            levels = [
                stage(
                    frequent_words.withColumns(
                        {"suffix": null_suffix, "probability": unigram_prob}
                    )
                )
            ]
            while len(levels) <= settings.depth and levels[-1].count:
                counts = _count_extended_ngrams(
                    texts, levels[-1], len(levels), num_tokens, settings.min_count
                )
                level_path = new_scratch_path(spark)
                with scratch_scope(spark):
                    level = _with_smoothed_probabilities(
                        materialize(counts), levels[-1], settings
                    )
                    levels.append(
                        write_parquet(level, level_path, {}, dictionaries=False)
                    )
            entries_df = _build_entries(vocabulary.rows, levels[1:], settings)
            entries = write_parquet(entries_df, path, {}, dictionaries=False)
        return cls(entries, len(levels) - 1, num_tokens, vocabulary.count)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row of scores per row of ``docs``, even if ``doc_id`` is null or duplicated.

        ``score`` is the text's log10 probability under the tree, and ``base_score`` under the root
        alone. ``n_known`` of the ``n_tokens`` were seen in training. A null or empty text is scored
        as a single end token, and long texts are not truncated. Other columns are ignored.
        """
        spark = docs.sparkSession
        num_buckets = _bucket_count(docs, self.train_tokens)
        with shuffles_released(spark), arrow_batches_of(spark, _SLICE_BYTES):
            broadcast_arrays = spark.sparkContext.broadcast(
                _build_worker_arrays(self.entries)
            )
            try:
                hot_pass_df = _score_with_hot_entries(
                    docs, broadcast_arrays, self.depth, num_buckets
                )
                hot_pass = stage(hot_pass_df, texts=F.count("text"))
            finally:
                broadcast_arrays.destroy()
            lookups = hot_pass.rows.where("asked IS NOT NULL").select("asked.*")
            partial_sums = _resolve_lookups(
                lookups, self.entries.rows, num_buckets, hot_pass.metrics["texts"]
            )
            rare_scores = materialize(_aggregate_text_scores(partial_sums))
        hot_scores = hot_pass.rows.where("text IS NOT NULL").select("text.*")
        log_normalizer = math.log10(self.train_tokens + self.distinct_tokens + 1)
        base_score = (
            col("hot_logs")
            + zeroifnull("rare_logs") * _LOG_UNIT
            - col("n_tokens") * log_normalizer
        )
        return hot_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("hot_known") + zeroifnull("rare_known")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("hot_gain") + zeroifnull("rare_gain") * _LOG_UNIT).alias(
                "score"
            ),
        )


def _to_fixed_point(values: Column, unit: float) -> Column:
    return rint(values / unit).cast("bigint")


def _fixed_point_sum(values: Column, unit: float) -> Column:
    """Sum in fixed point so that the result does not depend on row order."""
    return F.sum(_to_fixed_point(values, unit)) * unit


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offsets into it.

    Hashing is vectorized for short words, using two 8-byte integers and the word's length.
    """
    text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    joined = b" ".join([b"", *text_bytes, b" " * _MAX_SHORT_WORD_BYTES]).lower()
    codes = np.frombuffer(joined, np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = _splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
    tail_idx = np.flatnonzero(sizes > 8)
    tails = uint64_view[starts[tail_idx] + 8] & _LOW_BYTE_MASKS.take(
        sizes[tail_idx] - 8, mode="clip"
    )
    hashes[tail_idx] = _compute_sequence_keys(hashes[tail_idx], tails)
    hashes = _compute_sequence_keys(hashes, sizes).view(np.uint64)
    long_idx = tail_idx[sizes[tail_idx] > _MAX_SHORT_WORD_BYTES]
    spans = zip(starts[long_idx].tolist(), sizes[long_idx].tolist())
    hashes[long_idx] = [
        xxh64_intdigest(joined[pos : pos + size], HASH_SEED) for pos, size in spans
    ]

    offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in text_bytes])
    )
    token_hashes = np.insert(
        hashes, offsets[1:], np.uint64(xxh64_intdigest(b"", HASH_SEED))
    )
    return token_hashes.view(np.int64), offsets + np.arange(len(offsets))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned integers in place and return a signed view."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values.view(np.int64)


def _compute_sequence_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Combine context and suffix keys into n-gram keys."""
    return _splitmix64(
        contexts.view(np.uint64) * 0x9E3779B97F4A7C15 + suffixes.view(np.uint64)
    )


def _bucket_count(df: DataFrame, num_tokens: int) -> int:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        num_partitions * _BUCKETS_PER_PARTITION, num_tokens // _TOKENS_PER_BUCKET
    )


def _partition_by_bucket(
    keys: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Bucket ``columns`` by ``keys``, returning one row of arrays per non-empty ``bucket``."""
    # In NumPy, floor division by a constant is several times faster than modulo.
    bucket_ids = (keys - keys // num_buckets * num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(sizes)
    offsets = sizes_to_offsets(sizes[nonempty_buckets])
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[order]) for values in columns.values()
    )
    return pa.record_batch([nonempty_buckets, *list_arrays], ["bucket", *columns])


def _iter_ngram_keys(
    token_hashes: np.ndarray, offsets: np.ndarray, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per length, the n-gram keys ending at each token and a mask of those within one text."""
    keys = token_hashes
    within_text = np.ones(len(token_hashes), bool)
    yield keys, within_text
    for _ in range(1, max_length):
        keys = _compute_sequence_keys(np.roll(keys, 1), keys)
        within_text = np.roll(within_text, 1)
        within_text[offsets[:-1]] = False
        yield keys, within_text


def _count_words(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            token_hashes, _ = _hash_tokens(batch["text"])
            yield pa.record_batch(
                list(np.unique(token_hashes, return_counts=True)), ["key", "count"]
            )

    partial_counts = texts.mapInArrow(count_per_batch, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _aggregate_counts(
    context: np.ndarray, suffix: np.ndarray, count: np.ndarray | None = None
) -> pa.Table:
    """Sum ``count`` per distinct n-gram, or count occurrences if it is omitted."""
    group_ids, keys = pd.factorize(_compute_sequence_keys(context, suffix))
    row_idx = np.empty(len(keys), np.int64)
    row_idx[group_ids] = np.arange(len(group_ids))
    columns = [
        keys,
        context[row_idx],
        suffix[row_idx],
        np.bincount(group_ids, count).astype(np.int64),
    ]
    return pa.table(columns, ["key", "context", "suffix", "count"])


def _count_extended_ngrams(
    texts: DataFrame,
    prev_level: WriteResult,
    prev_length: int,
    num_tokens: int,
    min_count: int,
) -> DataFrame:
    """Return exact counts of all frequent n-grams of ``prev_length + 1`` words.

    Most candidates occur once, so they are shuffled as arrays per hash bucket, not row by row.
    The number of buckets scales with ``num_tokens`` to keep each bucket small.
    """
    frequent_filter = KeyFilter.of(prev_level)
    column_names = ("context", "suffix", "count")
    num_buckets = _bucket_count(texts, num_tokens)

    def bucket_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            token_hashes, offsets = _hash_tokens(batch["text"])
            *_, (keys, within_text) = _iter_ngram_keys(
                token_hashes, offsets, prev_length
            )
            is_candidate = within_text & frequent_filter.passes(keys)
            is_candidate = is_candidate & np.roll(is_candidate, 1)
            is_candidate[offsets[:-1]] = False
            end_idx = np.flatnonzero(is_candidate)
            counts = _aggregate_counts(keys[end_idx - 1], keys[end_idx])
            columns = {name: counts[name].to_numpy() for name in column_names}
            yield _partition_by_bucket(counts["key"].to_numpy(), num_buckets, **columns)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        counts = _aggregate_counts(
            *(pc.list_flatten(bucket[name]).to_numpy() for name in column_names)
        )
        return counts.filter(pc.greater_equal(counts["count"], min_count))

    schema = "bucket long, context array<long>, suffix array<long>, count array<long>"
    by_bucket = texts.mapInArrow(bucket_candidates, schema).groupBy("bucket")
    return by_bucket.applyInArrow(
        merge_counts, "key long, context long, suffix long, count long"
    )


def _with_smoothed_probabilities(
    counts: DataFrame, prev_level: WriteResult, settings: TreeSettings
) -> DataFrame:
    """Add the last word's conditional ``probability`` and its backoff estimate, ``inherited``."""
    suffixes = stage(
        prev_level.rows.selectExpr("key AS suffix", "probability AS inherited")
    )
    contexts = stage(
        prev_level.rows.selectExpr(
            "key AS context", "count AS occurrences", "suffix AS parent"
        )
    )
    joined = lookup_join(
        materialize(lookup_join(counts, suffixes, ["suffix"])), contexts, ["context"]
    )
    smoothed_count = (
        col("count") - settings.discount + settings.prior_weight * col("inherited")
    )
    return joined.withColumn(
        "probability", smoothed_count / (col("occurrences") + settings.prior_weight)
    )


def _prune_contexts(
    level: DataFrame, children: WriteResult | None, settings: TreeSettings
) -> DataFrame:
    """Keep contexts that diverge from their ``parent`` or have a retained child in ``children``.

    ``unlisted`` is the natural-log backoff weight for tokens not listed under the context.
    """
    prob = col("probability")
    backoff_prob = col("inherited")
    contexts = level.groupBy("context", "parent", "occurrences").agg(
        F.count("*").alias("n_listed"),
        (1 - _fixed_point_sum(prob, _MASS_UNIT)).alias("own_rest"),
        (1 - _fixed_point_sum(backoff_prob, _MASS_UNIT)).alias("inherited_rest"),
        _fixed_point_sum(prob * log(prob / backoff_prob), _MASS_UNIT).alias(
            "listed_divergence"
        ),
    )
    contexts = contexts.withColumn(
        "unlisted", log(col("own_rest") / col("inherited_rest"))
    )
    divergence = col("listed_divergence") + col("own_rest") * col("unlisted")
    is_retained = col("occurrences") * divergence > settings.min_divergence * col(
        "n_listed"
    )
    if children is not None:
        parents = children.rows.selectExpr(
            "parent AS context", "true AS is_parent"
        ).distinct()
        contexts = contexts.join(parents, "context", "left")
        is_retained = is_retained | col("is_parent")
    return contexts.where(is_retained).select(
        "context", "parent", "occurrences", "unlisted"
    )


def _build_entries(
    vocabulary: DataFrame, levels: list[WriteResult], settings: TreeSettings
) -> DataFrame:
    """Flatten the pruned tree into log-probability deltas that telescope to the longest context.

    A context is always followed by a token, so it always contributes its backoff weight. The entry
    for a listed n-gram corrects for the difference.
    """
    deltas = [vocabulary.selectExpr("key", "count", "true AS is_word", "0D AS step")]
    retained = None
    for level in reversed(levels):
        retained = stage(_prune_contexts(level.rows, retained, settings))
        ngrams = lookup_join(level.rows, retained, ["context"])
        deltas += [
            retained.rows.selectExpr("context", "occurrences", "false", "unlisted"),
            ngrams.selectExpr(
                "key", "count", "false", "ln(probability / inherited) - unlisted"
            ),
        ]
    return (
        reduce(lambda left, right: left.union(right), deltas)
        .groupBy("key")
        .agg(
            F.max("count").alias("count"),
            F.max("is_word").alias("is_word"),
            (F.sum("step") / math.log(10)).alias("gain"),
        )
    )


def _collect_hot_entries(entries: WriteResult) -> pa.Table:
    """Collect the most frequent entries up to the configured limit, purely to reduce join work."""
    capacity = int(
        entries.spark.conf.get(MAX_HOT_ENTRIES_SETTING, str(DEFAULT_MAX_HOT_ENTRIES))
    )
    frequency_bin = floor(log2("count") * 8)
    hot_entries = entries.rows
    for bin_id, bin_size in sorted(
        hot_entries.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (capacity := capacity - bin_size) < 0:
            hot_entries = hot_entries.where(frequency_bin > bin_id)
            break
    return hot_entries.toArrow()


def _build_worker_arrays(entries: WriteResult) -> tuple[np.ndarray, ...]:
    """Return the key filter's cells and the hot keys with their word flags, log counts and gains."""
    hot_entries = _collect_hot_entries(entries)
    hot_keys, is_word, gains = (
        hot_entries[name].to_numpy() for name in ("key", "is_word", "gain")
    )
    log_counts = np.log10(hot_entries["count"].to_numpy() + 1) * is_word
    return KeyFilter.of(entries).cells, hot_keys, is_word, log_counts, gains


def _score_with_hot_entries(
    docs: DataFrame, broadcast_arrays: Broadcast, depth: int, num_buckets: int
) -> DataFrame:
    """Return hot-entry scores (``text`` rows) and per-bucket rare-key lookups (``asked`` rows).

    The ``row`` of the text that requested a key is ``first_row`` plus its entry in ``owners``.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_cells, hot_keys, *hot_values = broadcast_arrays.value
        key_filter = KeyFilter(filter_cells)
        hot_index = pd.Index(hot_keys)
        first_row = TaskContext.get().partitionId() * _ROWS_PER_TASK
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            sums = np.zeros((3, len(batch)))
            token_counts = []
            misses = []
            for chunk in split_batches_by_bytes([batch], _PIECE_BYTES):
                token_hashes, offsets = _hash_tokens(chunk["text"])
                row_idx = len(token_counts) + np.arange(len(chunk), dtype=np.int32)
                token_rows = np.repeat(row_idx, np.diff(offsets))
                token_counts += np.diff(offsets).tolist()
                for keys, within_text in _iter_ngram_keys(
                    token_hashes, offsets, depth + 1
                ):
                    positions = np.flatnonzero(within_text & key_filter.passes(keys))
                    entry_idx = hot_index.get_indexer(keys[positions])
                    miss_positions = positions[entry_idx < 0]
                    hit_idx = np.flatnonzero(entry_idx >= 0)
                    misses.append((token_rows[miss_positions], keys[miss_positions]))
                    hit_rows = token_rows[positions[hit_idx]]
                    entry_idx = entry_idx[hit_idx]
                    for total, values in zip(sums, hot_values):
                        total += np.bincount(hit_rows, values[entry_idx], len(batch))
            rare_rows, rare_keys = map(np.concatenate, zip(*misses))
            lookups = _partition_by_bucket(
                rare_keys, num_buckets, keys_asked=rare_keys, owners=rare_rows
            )
            lookups = lookups.append_column(
                "first_row", pa.array(np.full(len(lookups), first_row))
            )
            scores = pa.record_batch(
                {
                    "row": first_row + np.arange(len(batch)),
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_counts,
                    "hot_known": sums[0].astype(np.int64),
                    "hot_logs": sums[1],
                    "hot_gain": sums[2],
                }
            )
            scores = scores.to_struct_array()
            lookups = lookups.to_struct_array()
            yield pa.record_batch(
                {"text": scores, "asked": pa.nulls(len(scores), lookups.type)}
            )
            yield pa.record_batch(
                {"text": pa.nulls(len(lookups), scores.type), "asked": lookups}
            )
            first_row += len(batch)

    schema = """text struct<row long, doc_id long, n_tokens long, hot_known long, hot_logs double,
            hot_gain double>,
        asked struct<bucket long, keys_asked array<long>, owners array<int>, first_row long>"""
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        score_partition, schema
    )


def _sum_by_row(partials: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    group_ids, row_ids = pd.factorize(
        np.concatenate([partial["row"] for partial in partials])
    )
    sums = {name: np.zeros(len(row_ids), np.int64) for name in _RARE_SUM_COLUMNS}
    for name, total in sums.items():
        np.add.at(
            total, group_ids, np.concatenate([partial[name] for partial in partials])
        )
    return {"row": row_ids, **sums}


def _iter_partial_sums(
    partials: Iterator[dict[str, np.ndarray]], capacity: int
) -> Iterator[dict[str, np.ndarray]]:
    """Sum by ``row`` whenever the buffer reaches ``capacity``, flushing it if still half full."""
    buffer, buffered_rows = [], 0
    for partial in partials:
        buffer.append(partial)
        buffered_rows += len(partial["row"])
        if buffered_rows >= capacity:
            buffer = [_sum_by_row(buffer)]
            buffered_rows = len(buffer[0]["row"])
            if 2 * buffered_rows >= capacity:
                yield buffer.pop()
                buffered_rows = 0
    if buffered_rows:
        yield _sum_by_row(buffer)


def _resolve_lookups(
    lookups: DataFrame, entries: DataFrame, num_buckets: int, num_texts: int
) -> DataFrame:
    """Join lookups to entries and return fixed-point sums by ``row``, as arrays per text bucket.

    A task indexes one bucket's entries at a time and probes the index with that bucket's lookups.
    Its sums cover only its own buckets, so a text can have partial sums from several tasks.
    """
    num_partitions = int(lookups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_text_buckets = max(num_partitions, num_texts // _TEXTS_PER_BUCKET)
    capacity = _SUMS_HELD

    def split_by_phase(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            phases = batch["turn"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(phases, prepend=-1)), len(phases)]
            ):
                yield phases[start], batch.slice(start, end - start)

    def hash_join(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        probe_phase = None
        columns = ["key", *_RARE_SUM_COLUMNS]
        for phase, chunks in groupby(split_by_phase(batches), lambda item: item[0]):
            if phase % 2 == 0:
                build_side = pa.concat_batches(
                    [chunk.select(columns) for _, chunk in chunks]
                )
                index = pd.Index(build_side["key"].to_numpy())
                probe_phase = phase + 1
            elif phase == probe_phase:
                for _, probe in chunks:
                    keys = probe["keys_asked"]
                    entry_idx = index.get_indexer(keys.flatten().to_numpy())
                    row_ids = np.repeat(
                        probe["first_row"].to_numpy(), keys.value_lengths().to_numpy()
                    )
                    row_ids += probe["owners"].flatten().to_numpy()
                    row_ids, entry_idx = (
                        row_ids[entry_idx >= 0],
                        entry_idx[entry_idx >= 0],
                    )
                    yield {
                        "row": row_ids,
                        **{
                            name: build_side[name].to_numpy()[entry_idx]
                            for name in _RARE_SUM_COLUMNS
                        },
                    }

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sums in _iter_partial_sums(hash_join(batches), capacity):
            yield _partition_by_bucket(sums["row"], num_text_buckets, **sums)

    log_count = when(col("is_word"), log10(col("count") + 1)).otherwise(0)
    entry_values = entries.select(
        "key",
        col("is_word").cast("bigint").alias("rare_known"),
        _to_fixed_point(log_count, _LOG_UNIT).alias("rare_logs"),
        _to_fixed_point(zeroifnull("gain"), _LOG_UNIT).alias("rare_gain"),
    )
    # Use empty arrays: Spark takes quadratic time to write a run of null arrays to an Arrow batch.
    empty_arrays = ("array() AS keys_asked", "array() AS owners")
    bucketed_entries = entry_values.selectExpr(
        "*", f"pmod(key, {num_buckets}) AS bucket", *empty_arrays
    )
    combined = bucketed_entries.unionByName(
        lookups, allowMissingColumns=True
    ).repartition("bucket")
    with_phase = combined.withColumn(
        "turn", expr("bucket * 2 + int(key IS NULL)")
    ).drop("bucket")
    schema = ", ".join(
        [
            "bucket long",
            *(f"{name} array<long>" for name in ("row", *_RARE_SUM_COLUMNS)),
        ]
    )
    return with_phase.sortWithinPartitions("turn").mapInArrow(resolve_partition, schema)


def _aggregate_text_scores(partial_sums: DataFrame) -> DataFrame:
    """Aggregate the bucketed ``partial_sums`` into totals per text, keyed by ``row``."""
    columns = ("row", *_RARE_SUM_COLUMNS)
    capacity = _SUMS_HELD

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            {name: batch[name].flatten().to_numpy() for name in columns}
            for batch in batches
        )
        yield from map(pa.record_batch, _iter_partial_sums(partials, capacity))

    by_bucket = partial_sums.repartition("bucket").sortWithinPartitions("bucket")
    sums = by_bucket.mapInArrow(
        merge_sums, ", ".join(f"{name} long" for name in columns)
    )
    return sums.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in _RARE_SUM_COLUMNS)
    )
