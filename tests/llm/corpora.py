"""Builders for small test corpora. All text, credentials and addresses are synthetic."""

from __future__ import annotations

import os
from itertools import cycle
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bindery.llm.corpus import SCHEMAS

SYLLABLES = {
    "aa": "ta ri mo na ke lu si po".split(),
    "bb": "sch ein ung ver öß be ach ich".split(),
    "cc": "при ст во ен ко да ли ны".split(),
}
# Column names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = """document row place key count size score start hash label fingerprint words
    found rejected stream taken text_hash template rule verdict secrets licenses""".split()


def prose(seed: int, words: int = 80, lang: str = "aa") -> str:
    """Generate sentences of synthetic words mixed with a few English stop words."""
    rng = Random(seed)

    def generate_word(position: int) -> str:
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        word = rng.choice(["the", "of", "and", "with"]) if position % 6 == 2 else word
        return word + (".\n" if position % 20 == 19 else " ")

    return "".join(map(generate_word, range(words))).rstrip(".\n ") + "."


def document(doc_id: int | None, text: str | None, lang="aa", source="web") -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_edge_case_documents() -> list[dict]:
    """Build normal documents plus nulls, blanks, duplicate rows and IDs, long texts and special characters."""
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "x",
        "two Words",
        "12 345 !",
        "a\xa0b\x1cc\x85d İ \u212a",
    ]
    texts += [
        "📚 😀 token = 'abc123xyz789'",
        "a  b \n\n c\n<|endoftext|> \n",
        "nul\0byte " * 3,
    ]
    texts += ["again and again " * 40, "line\nline\n \n \nline\r\nline"]
    texts += ["w" * 70_000, prose(1, 30_000)]
    sources = ["web", "web", "Books", "żurnal", "", None]
    normal_specs = zip(range(60), cycle(SYLLABLES), cycle(sources))
    rows = [
        document(n, prose(n, lang=lang), lang, source)
        for n, lang, source in normal_specs
    ]
    rows += [
        document(100 + n, text, None, sources[n % 6]) for n, text in enumerate(texts)
    ]
    rows += [rows[3], rows[3], document(4, prose(200))]
    rows += [document(None, prose(201)), document(None, None, None, None)]
    rows += [document(2**63 - 1, prose(0)), document(-(2**63), "x")]
    return Random(0).sample(rows, len(rows))


def _to_arrow(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_corpus_df(
    spark: SparkSession, rows: list[dict], table: str = "documents"
) -> DataFrame:
    """Build a corpus DataFrame from ``rows``, adding all ``CLASHING_COLUMNS``."""
    extra_columns = {name: lit("extra") for name in CLASHING_COLUMNS}
    return spark.createDataFrame(_to_arrow(table, rows)).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_corpus_df(
        spark, [document(*id_and_text) for id_and_text in enumerate(texts)]
    )


def write_corpus(corpus_dir: Path, **tables: list[dict]) -> str:
    """Write each corpus table as two Parquet files; omitted tables are written empty."""
    for table in SCHEMAS:
        (corpus_dir / f"{table}.parquet").mkdir(parents=True)
        for part in range(2):
            arrow_table = _to_arrow(table, tables.get(table, [])[part::2])
            pq.write_table(
                arrow_table, corpus_dir / f"{table}.parquet" / f"part-{part}.parquet"
            )
    return str(corpus_dir)


def stored_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters only."""
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]
