"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

An item's containment is the fraction of its distinct word shingles that appear in a document.
Items are partitioned by size, in powers of two. A partition's maximum size bounds how many
shingles of a contained item can be missing, and its items' MinHash sketches keep a few more hashes
than that. Every contained item therefore shares part of its sketch with the document, so there are
no false negatives. Shingles common to many items, such as task instructions, are selected last.

A fixed-length sketch would miss a short item in a long document. A document's sketch therefore
keeps all its hashes up to the maximum retained by any partition whose items could fit in it.
Candidate pairs with enough matching hashes are then verified against the actual shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    asc_nulls_first,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from bindery.functions.columns import let
from bindery.llm.corpus import pack_rows, document_key
from bindery.llm.joins import broadcast_if_small, lookup_join
from bindery.llm.text import extract_matches
from bindery.sources.scratch import WriteResult, stage

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EXTRA_MIN_HASHES = 2
_COMMON_SHINGLE_MIN_ITEMS = 8
_join_words = partial(concat_ws, " ")


@dataclass(frozen=True)
class SizePartition:
    """Bounds for similarly sized items: minimum shared shingles and maximum sketch hash."""

    min_shared: int
    max_hash: int


@dataclass(frozen=True)
class BenchmarkIndex:
    """An index of MinHash sketches for a benchmark's items.

    Words are lowercased runs of letters and digits, so matching ignores case and punctuation. An
    item shorter than a shingle is treated as one shingle, and matches every document containing
    those whole words consecutively, however common they are. ``short_widths`` holds the lengths of
    such items. In scripts without spaces, words are delimited only by punctuation.

    Null texts and texts without words never match. Duplicate items count once, and an empty
    benchmark flags nothing. Documents are never truncated. Rows with a null or duplicate id are
    each evaluated on their own text, other columns are ignored, and an empty input produces an
    empty result.
    """

    shingle_words: int
    short_widths: tuple[int, ...]
    items: WriteResult
    sketches: WriteResult
    partitions: tuple[SizePartition, ...]

    @classmethod
    def of(
        cls, benchmark_df: DataFrame, shingle_words: int = 5, threshold: float = 0.8
    ) -> BenchmarkIndex:
        """Index ``item_id`` and ``text`` to detect containment of at least ``threshold``."""
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

        def get_min_shared(size: Column) -> Column:
            return ceil(size * lit(Decimal(str(threshold)))).cast("int")

        size = F.size("shingles")
        shingled_df = (
            benchmark_df.select("item_id", "text")
            .distinct()
            .select(
                monotonically_increasing_id().alias("item"),
                "item_id",
                _build_distinct_shingles(shingle_words, _join_words).alias("shingles"),
                _build_distinct_shingles(shingle_words, xxhash64).alias("hashes"),
                least(F.size(_tokenize()), lit(shingle_words)).alias("width"),
            )
        )
        items = stage(
            shingled_df.where(size > 0).withColumns(
                {"size": size, "min_shared": get_min_shared(size)}
            ),
            shingles=zeroifnull(F.sum("size")),
            widths=collect_set("width"),
        )
        short_widths = tuple(sorted(set(items.metrics["widths"]) - {shingle_words}))

        max_size = F.pow(2, ceil(log2("size"))).cast("int")
        sketch_length = least(
            F.size("hashes"), max_size - get_min_shared(max_size) + _EXTRA_MIN_HASHES
        )
        sized_df = items.rows.select(
            "item",
            "min_shared",
            "hashes",
            max_size.alias("partition"),
            sketch_length.alias("length"),
            (sketch_length - col("size") + col("min_shared")).alias("min_agreeing"),
        )
        sketches = stage(
            _select_min_hashes(
                sized_df.withColumn("hash", explode("hashes")).drop("hashes")
            )
        )
        bounds_df = sketches.rows.groupBy("partition").agg(
            F.min("min_shared"), F.max("hash")
        )
        partitions = tuple(
            SizePartition(*row[1:]) for row in sorted(bounds_df.collect())
        )
        return cls(shingle_words, short_widths, items, sketches, partitions)

    def leaks(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id`` and ``containment`` for each document-item match."""
        return self._leaks(docs_df).select("document.doc_id", "item_id", "containment")

    def flag(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated`` flag, match count and max containment."""
        matches = self._leaks(docs_df).groupBy("document")
        matches = stage(
            matches.agg(count("*").alias("n_items"), F.max("containment").alias("best"))
        )
        joined_df = docs_df.select(document_key()).join(
            broadcast_if_small(matches), "document", "left"
        )
        return joined_df.select(
            "document.doc_id",
            isnotnull("n_items").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            zeroifnull("best").alias("containment"),
        )

    def drop_contaminated(self, docs_df: DataFrame) -> DataFrame:
        """Drop rows that contain a benchmark item and return the rest unchanged."""
        contaminated_df = broadcast_if_small(
            stage(self._leaks(docs_df).select("document").distinct())
        )
        return (
            pack_rows(docs_df, document_key())
            .join(contaminated_df, "document", "left_anti")
            .select("row.*")
        )

    def candidates(self, docs_df: DataFrame) -> DataFrame:
        """Return ``document`` and ``item`` pairs whose sketches overlap enough for containment."""

        def build_sketch(hashes: Column) -> Column:
            size = F.size(hashes)
            max_hashes = (
                when(size >= part.min_shared, part.max_hash) for part in self.partitions
            )
            hash_cutoff = array_max(array(*max_hashes).cast("array<bigint>"))
            return let(
                hash_cutoff, lambda cutoff: F.filter(hashes, lambda x: x <= cutoff)
            )

        min_hashes = let(self._windows(xxhash64), build_sketch)
        # Compute the key first: in the same select as explode, the text would be hashed per shingle.
        return (
            docs_df.select(document_key(), "text")
            .select("document", explode(min_hashes).alias("hash"))
            .join(broadcast_if_small(self.sketches), "hash")
            .groupBy("document", "item", "min_agreeing")
            .agg(F.size(collect_set("hash")).alias("agreeing"))
            .where("agreeing >= min_agreeing")
            .select("document", "item")
        )

    def _windows(self, combine: Callable[..., Column]) -> Column:
        """Build a document's shingles for every width used by the benchmark items."""
        return _build_shingles((self.shingle_words, *self.short_widths), combine)

    def _leaks(self, docs_df: DataFrame) -> DataFrame:
        """Verify candidates, shingling each text once and comparing it only to its candidate items."""
        candidate_pairs = stage(self.candidates(docs_df))
        items_df = broadcast_if_small(self.items, self.items.metrics["shingles"])
        pair_columns = ("document", "item", "item_id", "size", "min_shared")
        item_shingle = explode("shingles").alias("shingle")
        doc_shingles_df = (
            docs_df.select(document_key(), "text")
            .join(broadcast_if_small(candidate_pairs), "document", "left_semi")
            .select("document", explode(self._windows(_join_words)).alias("shingle"))
            .join(items_df.select(item_shingle), "shingle", "left_semi")
        )
        # Force a sort-merge join: Spark underestimates exploded rows and might broadcast them.
        return (
            candidate_pairs.rows.join(items_df, "item")
            .select(*pair_columns, item_shingle)
            .join(doc_shingles_df.hint("merge"), ["document", "shingle"], "left_semi")
            .groupBy(*pair_columns)
            .agg(count("*").alias("shared"))
            .where("shared >= min_shared")
            .selectExpr("document", "item_id", "shared / size AS containment")
        )


def _select_min_hashes(hashes_df: DataFrame) -> DataFrame:
    """Keep each item's ``length`` lowest hashes. Common hashes rank last, by ascending frequency."""
    hash_counts_df = hashes_df.groupBy("hash").agg(count("*").alias("holders"))
    common_hashes = stage(
        hash_counts_df.where(col("holders") >= _COMMON_SHINGLE_MIN_ITEMS)
    )
    item_window = Window.partitionBy("item").orderBy(asc_nulls_first("holders"), "hash")
    ranked_df = lookup_join(hashes_df, common_hashes, ["hash"], "left")
    ranked_df = ranked_df.withColumn("place", row_number().over(item_window))
    return ranked_df.where("place <= length").drop("holders", "place", "length")


def _tokenize() -> Column:
    return extract_matches(lower("text"), _WORD_PATTERN)


def _build_shingles(widths: Sequence[int], combine: Callable[..., Column]) -> Column:
    """Build shingles of ``text`` for each width, applying ``combine`` to each shingle's words."""

    def build_for_width(words: Column, width: int) -> Column:
        def build_shingle(start: Column) -> Column:
            return combine(*(get(words, start + offset) for offset in range(width)))

        starts = sequence(lit(0), greatest(F.size(words) - width, lit(0)))
        return when(F.size(words) > 0, transform(starts, build_shingle)).otherwise(
            array()
        )

    return let(
        _tokenize(),
        lambda words: concat(*(build_for_width(words, width) for width in widths)),
    )


def _build_distinct_shingles(width: int, combine: Callable[..., Column]) -> Column:
    return array_distinct(_build_shingles([width], combine))
