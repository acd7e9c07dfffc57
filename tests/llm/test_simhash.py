from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from bindery.llm.components import connected_components
from bindery.llm.gray_index import find_hamming_edges, with_gray_rank
from bindery.llm.queries import simhash_components
from bindery.llm.simhash import drop_near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpora import document, make_corpus_df, prose, stored_rows, split_words


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    bit_counts = [(hashes >> np.uint64(bit) & 1).sum() for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return [(fingerprints[a], fingerprints[b]) for a, b in pairs]


def test_components_match_all_pairs_comparison(spark, corpus):
    rows = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in stored_rows(corpus)
    ]
    fingerprints = [fingerprint for _, fingerprint in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )

    def get_min_doc_id(component):
        return min(
            (n for n, fp in rows if fp in component and n is not None), default=None
        )

    expected = [(n, f"{fp:016x}", get_min_doc_id(components[fp])) for n, fp in rows]
    assert_same_rows(simhash_components(spark, corpus), expected)


@pytest.mark.parametrize(
    ("distance", "block_size"), [(2, 8), (2, 10_000), (3, 100), (0, 100)]
)
def test_index_preserves_connectivity_across_clusters_chains_and_blocks(
    spark, distance, block_size
):
    rng, values = Random(5), {0, 1 << 63, 2**64 - 1}
    for _ in range(25):
        centre = chain = rng.getrandbits(64)
        for _ in range(rng.choice([1, 5, 60])):
            chain ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values |= {chain, centre ^ (rng.getrandbits(64) & 0x8100_0410_0020_0803)}
    signed = [value - (value >> 63 << 64) for value in values]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = find_hamming_edges(
        fingerprints_df, len(signed), distance, block_size
    ).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_near_duplicate_pairs(signed, distance)
    )


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes_df = spark.range(64).selectExpr("shiftleft(id, 58) AS code")
    sorted_rows = with_gray_rank(codes_df, "code").orderBy("gray_rank").collect()
    assert [row.code % 2**64 for row in sorted_rows] == [
        (n ^ n >> 1) << 58 for n in range(64)
    ]


def test_path_and_star_graphs_each_form_one_component(spark):
    path_edges_df = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    star_edges_df = spark.range(1_000, 3_000).selectExpr("-1L AS a", "id AS b")
    sizes_df = (
        connected_components(path_edges_df.union(star_edges_df))
        .groupBy("label")
        .count()
    )
    assert_same_rows(sizes_df.select("count"), [(61,), (2_001,)])


def test_deduplication_breaks_id_and_text_ties_deterministically(spark):
    rows = [document(1, prose(1), source=source) for source in ("books", "web", None)]
    for input_rows in (rows, rows[::-1]):
        docs_df = make_corpus_df(spark, input_rows).withColumn(
            "tags.of", expr("map('kind', 1)")
        )
        assert_same_rows(
            drop_near_duplicates(docs_df).select("doc_id", "source"), [(1, "books")]
        )


def test_deduplication_keeps_one_full_row_per_component_and_shuffles_once(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    long_text = prose(1, 4_000)
    expected = [
        document(2, long_text),
        document(3, prose(2)),
        document(3, prose(3)),
        document(8, ""),
    ]
    expected.append(document(None, prose(4)))
    duplicates = [
        document(5, f"{long_text} more"),
        document(None, long_text.upper()),
        document(9, None),
    ]
    duplicates.append(expected[1])
    deduplicated_df = drop_near_duplicates(make_corpus_df(spark, duplicates + expected))
    deduplicated_df.explain()
    # Expect one shuffle for the input rows and one for the keys of the retained rows.
    assert capsys.readouterr().out.count("Exchange") == 2
    assert_same_rows(deduplicated_df, make_corpus_df(spark, expected))
