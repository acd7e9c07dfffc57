"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, struct
from xxhash import xxh64_intdigest

from bindery.functions.columns import ColumnLike
from bindery.llm.batches import HASH_SEED, tokenize_lowercase
from bindery.llm.components import connected_components
from bindery.llm.corpus import pack_rows, document_key, deduplicate_documents
from bindery.llm.gray_index import find_hamming_edges
from bindery.llm.joins import lookup_join
from bindery.sources.scratch import WriteResult, materialize, stage

_HASHES_PER_STEP = 1 << 14


def simhash(text: ColumnLike, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash from the bits set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams with ASCII letters lowercased, including duplicates. A text shorter
    than ``shingle_words`` is a single shingle. Null text or text with no words has fingerprint 0.
    """

    def compute_fingerprint(words: list[bytes]) -> int:
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.uint32)
        for start in range(0, len(hashes), _HASHES_PER_STEP):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_STEP].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_fingerprint, tokenize_lowercase(texts)), pa.int64())

    return fingerprints(text)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row, with ``doc_id``, ``fingerprint`` and ``component_id`` (the
    group's smallest ID). Null IDs sort last, so ``component_id`` is null only if every ID in the
    group is null. Null and empty texts share fingerprint 0 and are linked like any other text.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _select_group_representatives(fingerprints, max_distance)
    return lookup_join(fingerprints, representatives, ["fingerprint"]).select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the full row with the smallest ID in each group from :func:`group_near_duplicates`.

    Ties are broken by a hash of the text, then by the other columns. Exact duplicates are reduced
    to a single row.
    """
    representatives = _select_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    representative_keys = representatives.rows.where("is_own").select(
        col("first").alias("document")
    )
    unique_docs = deduplicate_documents(pack_rows(docs, document_key()))
    return unique_docs.join(representative_keys, "document", "left_semi").select(
        "row.*"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return materialize(docs.select(document_key(), fingerprint))


def _select_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> WriteResult:
    """Map each distinct fingerprint to its group's representative document (``first``).

    ``is_own`` marks the representative's own fingerprint. Fingerprints are deduplicated before
    searching for edges and computing components.
    """
    sort_key = struct(isnull("document.doc_id").alias("lacks_id"), "document")
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    edges = find_hamming_edges(
        distinct.rows.select("fingerprint"), distinct.count, max_distance
    )
    labels = connected_components(edges).toDF("fingerprint", "label")

    labeled = materialize(distinct.rows.join(labels, "fingerprint"))
    representatives = stage(labeled.groupBy("label").agg(F.min("own").alias("best")))
    df = distinct.rows.join(
        lookup_join(labeled.drop("own"), representatives, ["label"]),
        "fingerprint",
        "left",
    )
    representative_sql = "coalesce(best, own)"
    return stage(
        df.selectExpr(
            "fingerprint",
            f"{representative_sql}.document AS first",
            f"{representative_sql} = own AS is_own",
        )
    )
