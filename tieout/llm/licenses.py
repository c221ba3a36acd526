"""Detect license text in documents using n-gram matching and diagonal voting.

Each n-gram of ``NGRAM_SIZE`` words in a document is hashed and joined to an inverted index of the
template n-grams. A hit votes for a *diagonal*: its position in the document minus its position in the
template. An exact copy puts all its votes on one diagonal, and each inserted or deleted word shifts
the following votes to an adjacent one. Nearby diagonals are therefore merged into a span, which is
then verified against the template.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    expr,
    first,
    inline,
    lag,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tieout.llm.documents import DOC_KEY_COLUMNS, doc_key_exprs
from tieout.llm.expressions import (
    ascii_lower,
    nested_literal,
    null_to_empty,
    map_sliding_windows,
    extract_words,
)
from tieout.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from tieout.operators.skew import join_lookup
from tieout.runtime.scratch import materialize

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
# Cap the total template size because templates are broadcast. This fits hundreds of full license texts.
MAX_TEMPLATE_WORDS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    max_drift: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches``, sorted by position, for each input row.

    A match has ``start`` and ``end`` (zero-based word offsets, end exclusive), its ``template`` index, that
    template's ``label``, and a ``score``: the number of matched template words divided by the template
    length or span length, whichever is greater. A single edit may insert or delete up to ``max_drift`` words.

    Null text is treated as empty and has no matches. Text is never truncated, duplicate rows each get
    a result, empty input returns no rows, and extra columns are ignored.
    """
    catalogue = _build_template_catalogue(docs.sparkSession, templates, max_drift)
    hits = materialize(_find_ngram_hits(docs, catalogue))
    spans = _filter_verified_spans(
        _merge_adjacent_diagonals(
            _group_by_diagonal(hits).join(
                broadcast(catalogue.drop("grams")), "template"
            )
        )
    )
    match = struct("start", "end", "template", "label", "score")
    matches_by_doc = materialize(
        spans.groupBy(*DOC_KEY_COLUMNS).agg(
            sort_array(collect_list(match)).alias("matches")
        )
    )
    scanned = join_lookup(
        hits.filter("is_first").select(*DOC_KEY_COLUMNS, "n_words"),
        matches_by_doc,
        DOC_KEY_COLUMNS,
    )
    return scanned.select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _tokenize(column: str) -> Column:
    return extract_words(ascii_lower(null_to_empty(column)), WORD_PATTERN)


def _build_ngrams(words: Column) -> Column:
    return map_sliding_windows(
        words, NGRAM_SIZE, lambda window, pos: concat_ws(" ", *window)
    )


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[LicenseTemplate], max_drift: int
) -> DataFrame:
    """Return one row per template with its ``grams``, ``required`` n-gram offsets and allowed ``drift``."""
    word_counts = [
        len(re.findall(WORD_PATTERN, template.text.lower())) for template in templates
    ]
    if (
        any(count < NGRAM_SIZE for count in word_counts)
        or sum(word_counts) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need {NGRAM_SIZE} words each, and may have {MAX_TEMPLATE_WORDS} in all"
        )
    records = [
        {"template": index, **asdict(template)}
        for index, template in enumerate(templates)
    ]
    schema = "array<struct<template: int, label: string, text: string, min_score: double, key_phrase: string>>"
    template_rows = spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, schema))
    )
    with_ngrams = template_rows.withColumns(
        {
            "grams": _build_ngrams(_tokenize("text")),
            "key_grams": _build_ngrams(_tokenize("key_phrase")),
        }
    )
    return with_ngrams.withColumn(
        "length", size("grams") + (NGRAM_SIZE - 1)
    ).selectExpr(
        "template",
        "label",
        "min_score",
        "length",
        "grams",
        "filter(sequence(0, size(grams) - 1), at -> array_contains(key_grams, grams[at])) AS required",
        f"least({max_drift}, floor(length * (1 - min_score))) AS drift",
    )


def _find_ngram_hits(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return n-grams whose hash occurs in a template, plus each row's first n-gram so no input row is lost."""
    template_ngrams = catalogue.selectExpr(
        "template", "posexplode(grams) AS (offset, wording)"
    )
    inverted_index = template_ngrams.groupBy(xxhash64("wording").alias("hash")).agg(
        collect_list(struct("template", "offset", "wording")).alias("places")
    )
    tokenized = docs.select(*doc_key_exprs(), _tokenize("text").alias("words"))
    with_ngrams = tokenized.select(
        *DOC_KEY_COLUMNS,
        size("words").cast("long").alias("n_words"),
        _build_ngrams(tokenized.words).alias("grams"),
    )
    doc_ngrams = with_ngrams.selectExpr(
        *DOC_KEY_COLUMNS, "n_words", "posexplode_outer(grams) AS (at, gram)"
    )
    hashed = doc_ngrams.selectExpr(
        "*", "xxhash64(gram) AS hash", "coalesce(at, 0) = 0 AS is_first"
    )
    return (
        hashed.join(broadcast(inverted_index), "hash", "left")
        .filter("is_first OR places IS NOT NULL")
        .drop("hash")
    )


def _group_by_diagonal(hits: DataFrame) -> DataFrame:
    """Collect the matched template ``offsets`` per diagonal, comparing n-gram text to exclude hash collisions."""
    votes = hits.selectExpr(*DOC_KEY_COLUMNS, "at", "gram", "inline(places)").filter(
        "gram = wording"
    )
    by_diagonal = votes.groupBy(
        *DOC_KEY_COLUMNS, "template", expr("at - offset").alias("diagonal")
    )
    return by_diagonal.agg(collect_set("offset").alias("offsets"))


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge consecutive diagonals into spans, starting a new span when the gap exceeds the template's drift."""
    window = Window.partitionBy(*DOC_KEY_COLUMNS, "template").orderBy("diagonal")
    exceeds_drift = col("diagonal") - lag("diagonal").over(window) > col("drift")
    banded = diagonals.withColumn("is_apart", exceeds_drift).withColumn(
        "band", count_if("is_apart").over(window)
    )
    return banded.groupBy(*DOC_KEY_COLUMNS, "template", "band").agg(
        *(
            first(name).alias(name)
            for name in ("label", "min_score", "length", "required")
        ),
        expr("array_distinct(flatten(collect_list(offsets))) AS offsets"),
        expr("bigint(min(diagonal + array_min(offsets))) AS start"),
        expr(f"bigint(max(diagonal + array_max(offsets)) + {NGRAM_SIZE}) AS end"),
    )


def _filter_verified_spans(spans: DataFrame) -> DataFrame:
    matched_word_count_sql = f"size(array_distinct(flatten(transform(offsets, at -> sequence(at, at + {NGRAM_SIZE - 1})))))"
    scored = spans.withColumn(
        "score", expr(f"{matched_word_count_sql} / greatest(length, end - start)")
    )
    return scored.filter(
        "score >= min_score AND size(array_except(required, offsets)) = 0"
    )
