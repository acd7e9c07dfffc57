"""Detect licenses in texts by exact template matching, allowing optional and variable parts."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, arrow_udf, col, lit, size, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bindery.llm.automaton import TemplateAutomaton
from bindery.llm.license_templates import TEMPLATES, LicenseTemplate
from bindery.llm.text import ascii_lower, extract_matches

# Runs of digits, a-z and non-ASCII characters. Input is lowercased first, so matching ignores
# ASCII case, punctuation and whitespace.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MATCHES_SCHEMA = "array<struct<label string, evidence double, start long, end long>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and a ``licenses`` array for each row, without a shuffle.

    Each match has its template's ``label`` and ``evidence``, plus zero-based word offsets ``start``
    and ``end`` (exclusive). Matches are sorted by start, then by template, and may overlap. Spark
    splits every text into words, and the automaton scans only texts containing an anchor word.

    Null or empty texts have no words and no licenses. Long texts are not truncated. Rows with null
    or duplicate ids are kept, other columns are ignored, and empty input gives empty output.
    """
    automaton = TemplateAutomaton(
        [template.markup for template in templates], template_words
    )
    metadata = [(template.label, template.evidence) for template in templates]
    result_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def match_templates(words: pa.ListScalar) -> list[tuple]:
        matches = automaton.find(words.as_py() or [])
        return [
            (*metadata[template_index], start, end)
            for start, template_index, end in matches
        ]

    @arrow_udf(_MATCHES_SCHEMA)
    def find_licenses(word_lists: pa.Array) -> pa.Array:
        return pa.array(map(match_templates, word_lists), result_type)

    tokenized = docs.select(
        "doc_id",
        extract_matches(ascii_lower("text"), LICENSE_WORD_PATTERN).alias("words"),
    )
    anchors = lit(sorted(automaton.anchors)).cast("array<string>")
    return tokenized.select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        find_licenses(when(arrays_overlap("words", anchors), col("words"))).alias(
            "licenses"
        ),
    )


def template_words(wording: str) -> list[str]:
    """Split template text into words using the same rules as for documents."""
    return re.findall(LICENSE_WORD_PATTERN, wording.encode().lower().decode())
