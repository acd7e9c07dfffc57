"""Mix corpus sources to target weights using fixed-length blocks of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. For every
output shard, the number of slots per source is sampled from a multinomial distribution. A source's
slots are numbered across all shards, and a separate permutation for each source and epoch maps
those numbers to blocks. Slots and blocks are then joined by index. Only sizes and indexes are
shuffled until the text is requested, and neither sources nor blocks are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    count_if,
    equal_null,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from bindery.functions.columns import let
from bindery.llm.corpus import pack_rows, document_key, deduplicate_documents
from bindery.llm.joins import lookup_join
from bindery.llm.text import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    count_matches,
    extract_matches,
)
from bindery.operators.ordered import OrderedRows, RowNumber, RunningSum
from bindery.sources.scratch import WriteResult, materialize, stage

Weights = Mapping[str | None, float] | Sequence[float]

_SHARDS_PER_STRETCH = 256
_SHUFFLE_ROUNDS = 24


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``total_share`` times the corpus, with ``max_epochs`` per source."""

    total_share: float = 1.0
    max_epochs: int = 1
    block_words: int = 1_024
    shard_blocks: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing ``docs``: each row's word offset in its source, and each slot's block."""

    docs: DataFrame
    settings: MixSettings
    targets: WriteResult
    placed: DataFrame
    slots: DataFrame

    @classmethod
    def plan(
        cls, docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
    ) -> MixPlan:
        """Plan a mix of ``text`` by ``source``, deterministic for a given input and seed.

        ``weights`` is either a mapping by source (missing sources default to 0) or a sequence
        assigned round-robin to the sources in code point order. Null is treated as a regular source
        and sorts last. Each target is capped at ``max_epochs`` times the source size, and the excess
        is redistributed by weight among the remaining sources.

        Null and empty texts contribute no words, and long texts span multiple blocks. Duplicate
        rows count as separate documents, and empty input produces an empty mix. IDs may be null,
        and other columns are ignored.
        """
        size = count_matches("text").alias("size")
        doc_sizes = stage(docs.select(document_key("source"), "source", size))
        sources = doc_sizes.rows.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        targets = _compute_source_targets(
            _with_source_weights(stage(sources), weights), settings
        )
        shard_counts = materialize(_sample_shard_counts(targets, settings))
        # Materialize the slots, or Spark would estimate their size from the much smaller
        # shard counts and broadcast them.
        slots = materialize(_assign_blocks_to_slots(shard_counts, targets, settings))
        return cls(
            docs,
            settings,
            targets,
            materialize(_with_word_offsets(doc_sizes, settings.seed)),
            slots,
        )

    def usage(self) -> DataFrame:
        """Return each row's ``size``, its source's size and target, and the words ``taken``.

        A source's last slot is truncated so that its total ``taken`` equals its rounded target.
        """
        words_taken = self._pieces().groupBy("row").agg(F.sum("n_words").alias("taken"))
        df = lookup_join(self.placed, self.targets, ["stream"])
        df = df.join(words_taken, "row", "left").fillna({"taken": 0})
        return df.select(
            "document.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the mix as blocks, with columns ``shard``, ``slot``, ``source`` and ``words``.

        Only a source's last block and last slot can be shorter than ``block_words``.
        """
        segment = struct("shard", "slot", "offset", "first_word", "n_words")
        # Collect one list per row: a document may have too many duplicates for a single list.
        by_row = self._pieces().groupBy("row", "document")
        row_segments = by_row.agg(collect_list(segment).alias("pieces")).drop("row")
        segments_with_words = let(
            extract_matches("row.text"),
            lambda words: transform(
                "pieces", lambda s: s.withField("words", _part(words, s))
            ),
        )
        segments = (
            self._rows()
            .join(row_segments, "document")
            .select("row.source", inline(segments_with_words))
        )
        ordered_words = sort_array(collect_list(struct("offset", "words")))["words"]
        return segments.groupBy("shard", "slot", "source").agg(
            flatten(ordered_words).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mix as rows of ``docs``, repeating each row once per epoch that samples it.

        If an epoch samples only some of a document's blocks, ``text`` is trimmed to those words.
        Rows with the same ID, text and source are duplicates of one document. They all take their
        other columns from a single, deterministically chosen row.
        """

        def concat_spans(words: Column) -> Column:
            return array_join(
                flatten(transform("spans", lambda s: _part(words, s))), ""
            )

        spans = sort_array(collect_list(struct("first_word", "n_words"))).alias("spans")
        samples = self._pieces().groupBy("row", "epoch", "document", "size")
        samples = samples.agg(
            spans, (F.sum("n_words") == col("size")).alias("whole")
        ).drop("row")
        words_with_spaces = extract_matches(
            "row.text", f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"
        )
        text = when(col("whole"), col("row.text")).otherwise(
            let(words_with_spaces, concat_spans)
        )
        df = self._rows().join(samples, "document")
        return df.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def _rows(self) -> DataFrame:
        return deduplicate_documents(pack_rows(self.docs, document_key("source")))

    def _pieces(self) -> DataFrame:
        """Return the document segments in each slot. A block has at most one slot per epoch."""
        block_words = self.settings.block_words
        explode_blocks = f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})) AS block"
        segment_start = f"greatest(start, block * {block_words})"
        segments = self.placed.where("size > 0").selectExpr("*", explode_blocks)
        return (
            segments.join(self.slots, ["stream", "block"])
            .selectExpr(
                "*",
                f"{segment_start} - start AS first_word",
                f"{segment_start} - block * {block_words} AS offset",
                f"least(start + size, block * {block_words} + filled) - {segment_start} AS n_words",
            )
            .where("n_words > 0")
        )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table.
    """

    def apply_round(position: Column, round_index: Column) -> Column:
        def swap_or_not(partner: Column) -> Column:
            should_swap = xxhash64(key, round_index, greatest(position, partner)) < 0
            return when(should_swap, partner).otherwise(position)

        return let(
            pmod(xxhash64(key, round_index) % size - position, size), swap_or_not
        )

    return aggregate(
        lit(list(range(_SHUFFLE_ROUNDS))), index.cast("bigint"), apply_round
    )


def _source_join_key() -> Column:
    """Hash ``source`` into a compact, non-null join key."""
    return xxhash64("source").alias("stream")


def _part(words: Column, segment: Column) -> Column:
    return F.slice(
        words, segment["first_word"].cast("int") + 1, segment["n_words"].cast("int")
    )


def _with_source_weights(sources: WriteResult, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_lookup = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = sources.spark.createDataFrame(
            weight_lookup, "named string, weight double"
        )
        df = sources.rows.join(weight_lookup, equal_null("source", "named"), "left")
        return materialize(df.drop("named").fillna({"weight": 0.0}))
    df = sources.rows.withColumn("unnamed", isnull("source"))
    sorted_sources = OrderedRows.of(df, [], ["unnamed", "source"], sources.count)
    df = sorted_sources.compute(place=RowNumber()).rows
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return materialize(df.select("source", "source_size", weight.alias("weight")))


def _compute_source_targets(sources: DataFrame, settings: MixSettings) -> WriteResult:
    """Compute each source's target word count, rounded quota and number of slots."""
    size = col("source_size")
    weight = col("weight")
    max_words = when(weight > 0, size * float(settings.max_epochs)).otherwise(0.0)
    words_per_weight, prev_n_capped = 0.0, -1
    while words_per_weight < math.inf:
        is_capped = max_words <= weight * words_per_weight
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(size) * settings.total_share
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped:
            break
        words_per_weight = (
            remaining_words / uncapped_weight if uncapped_weight else math.inf
        )
        prev_n_capped = n_capped

    def block_count_sql(words_sql: str) -> str:
        return (
            f"(({words_sql}) + {settings.block_words - 1}) DIV {settings.block_words}"
        )

    slot_count_sql = f"quota DIV source_size * ({block_count_sql('source_size')}) + {block_count_sql('quota % source_size')}"
    targets = (
        sources.select(
            "*",
            _source_join_key(),
            least(max_words, weight * words_per_weight).alias("target"),
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("n_blocks", expr(block_count_sql("source_size")))
        .withColumn("n_slots", expr(f"if(quota > 0, {slot_count_sql}, 0)"))
    )
    return stage(targets, slots=zeroifnull(F.sum("n_slots")))


def _with_word_offsets(doc_sizes: WriteResult, seed: int) -> DataFrame:
    """Add each row's ``start`` word offset in its source. Large sources are summed in slices."""
    sort_key = xxhash64(lit(seed), "document").alias("lot")
    rows = doc_sizes.rows.select("document", "size", _source_join_key(), sort_key)
    rows = OrderedRows.of(rows, ["stream"], ["lot"], doc_sizes.count).compute(
        end=RunningSum("size")
    )
    return rows.rows.selectExpr(
        "monotonically_increasing_id() AS row",
        "document",
        "size",
        "stream",
        "end - size AS start",
    )


def _sample_shard_counts(targets: WriteResult, settings: MixSettings) -> DataFrame:
    """Sample the slot ``count`` per shard and source, with the source's ``first`` slot number.

    Shards are partitioned into groups (``stretch``) that each get an even share of every source's
    slots, so the groups can be sampled in parallel. Each shard is sampled from its group's
    remaining slots, which keeps the totals exact.
    """
    n_shards = max(1, math.ceil(targets.metrics["slots"] / settings.shard_blocks))
    n_groups = math.ceil(n_shards / _SHARDS_PER_STRETCH)
    shards_per_group = math.ceil(n_shards / n_groups)
    seed = settings.seed

    def sample_group(slot_ranges: pa.Table) -> pa.Table:
        slot_ranges = slot_ranges.sort_by("stream")
        group_id = slot_ranges["stretch"][0].as_py()
        rng = np.random.default_rng([seed % 2**64, group_id])
        stream, first, end = (
            slot_ranges[name].to_numpy() for name in ("stream", "first", "end")
        )
        shard_tables = []
        for shard in range(shards_per_group):
            shard_size = -(-(end - first).sum() // (shards_per_group - shard))
            counts = sample_capped_multinomial(rng, shard_size, end - first)
            columns = {
                "shard": np.full(len(stream), group_id * shards_per_group + shard),
                "shard_size": np.full(len(stream), shard_size),
                "stream": stream,
                "first": first,
                "count": counts,
                "before": np.cumsum(counts) - counts,
            }
            shard_tables.append(pa.table(columns).filter(counts > 0))
            first = first + counts
        return pa.concat_tables(shard_tables)

    slot_ranges = (
        targets.rows.where("n_slots > 0")
        .selectExpr("stream", "n_slots", f"least(n_slots, {n_groups}) AS parts")
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
        .selectExpr(
            "stream",
            f"pmod(stream % {n_groups} + part, {n_groups}) AS stretch",
            "part * n_slots DIV parts AS first",
            "(part + 1) * n_slots DIV parts AS end",
        )
    )
    schema = (
        "shard long, shard_size long, stream long, first long, count long, before long"
    )
    return slot_ranges.groupBy("stretch").applyInArrow(sample_group, schema)


def sample_capped_multinomial(
    rng: np.random.Generator, size: int, capacity: np.ndarray
) -> np.ndarray:
    """Draw ``size`` samples in proportion to ``capacity``, resampling any that exceed it."""
    counts = np.zeros_like(capacity)
    while n_remaining := size - counts.sum():
        available = capacity - counts
        counts += np.minimum(
            rng.multinomial(n_remaining, available / available.sum()), available
        )
    return counts


def _assign_blocks_to_slots(
    shard_counts: DataFrame, targets: WriteResult, settings: MixSettings
) -> DataFrame:
    """Assign each slot a block and word count (``filled``). A partial block ends its epoch."""
    block_words = settings.block_words
    seed = lit(settings.seed)
    shuffle_partitions = int(
        shard_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = min(
        shuffle_partitions, 1 + targets.metrics["slots"] // settings.shard_blocks
    )
    indexed_slots = (
        lookup_join(shard_counts, targets, ["stream"])
        .repartition(n_partitions, "shard", "stream")
        .selectExpr("*", "explode(sequence(0, count - 1)) AS nth")
        .selectExpr(
            "*",
            "(first + nth) DIV n_blocks AS epoch",
            "(first + nth) % n_blocks AS turn",
        )
    )
    index_in_epoch = col("turn")
    n_full_blocks = expr(f"source_size DIV {block_words}")
    permuted_block = permute_index(
        index_in_epoch, n_full_blocks, xxhash64(seed, "stream", "epoch")
    )
    slot = permute_index(
        expr("before + nth"), col("shard_size"), xxhash64(seed, "shard")
    )
    return indexed_slots.select(
        "shard",
        slot.alias("slot"),
        "stream",
        "epoch",
        when(index_in_epoch < n_full_blocks, permuted_block)
        .otherwise(index_in_epoch)
        .alias("block"),
        expr(
            f"least({block_words}, quota - epoch * source_size - turn * {block_words})"
        ).alias("filled"),
    )
