"""Detect personally identifiable information (PII) by bootstrapping from known identifiers.

Strictly formatted emails, IP addresses, card numbers and phone numbers are the *seeds*. The context words
around a mention are its *patterns*, and patterns and *instances* (distinct values) form a bipartite graph
over the corpus. A pattern gains confidence when its instances are labelled with the same kind. A confident
pattern propagates that kind to its unlabelled instances, such as a phone number without a country code,
which then provide evidence for their other patterns. See Agichtein and Gravano, "Snowball" (2000).

Text is scanned once. Edges are deduplicated by pattern and instance, so duplicate documents add no
evidence, and the graph stores hashes instead of raw identifiers.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tieout.llm.expressions import sanitize_utf8
from tieout.llm.identifiers import INVALID_KIND, Mention, find_mentions
from tieout.operators.skew import ROW_ID_COLUMN, join_lookup, materialize_with_row_id
from tieout.runtime.scratch import materialize

MENTION_FIELD_TYPES = (
    pa.int32(),
    pa.int32(),
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.list_(pa.string()),
)
MENTIONS_TYPE = pa.list_(pa.struct(zip(Mention._fields, MENTION_FIELD_TYPES)))


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern confidence and label propagation.

    A pattern's confidence in a kind is the summed confidence of its instances of that kind, divided by
    (instance count + ``doubt``). An unlabelled instance counts only as ``unknown_weight``, since it may be
    of that kind. Labels propagate at most ``max_hops`` patterns from a seed, which limits semantic drift.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    unknown_weight: float = 0.25
    max_hops: int = 4


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans``, sorted by position, for each input row.

    A span has ``start`` and ``end`` (code point offsets, end exclusive), ``kind``, ``confidence`` and
    ``is_strict`` (identified by format alone). ``seeds`` may supply additional known identifiers by ``kind``
    and ``value``, including custom kinds such as customer numbers.

    Null text is treated as empty and has no spans. Text is never truncated, and duplicate rows each get
    a result. Ties between kinds resolve to the name that sorts last. Empty input returns no rows, and extra
    columns are ignored.
    """
    scanned = materialize_with_row_id(
        docs.select(
            "doc_id", _extract_mentions(sanitize_utf8("text")).alias("mentions")
        )
    )
    mentions = scanned.select(ROW_ID_COLUMN, inline("mentions"))
    inferred_labels = _bootstrap_labels(
        _build_pattern_graph(mentions, seeds), bootstrap
    ).where(col("kind") != INVALID_KIND)

    candidates = mentions.where("kind IS NULL").select(
        ROW_ID_COLUMN, "start", "end", "instance"
    )
    span = struct("start", "end", "kind", "confidence", lit(False).alias("is_strict"))
    confirmed = join_lookup(candidates, inferred_labels, ["instance"], "inner")
    inferred_spans = confirmed.groupBy(ROW_ID_COLUMN).agg(
        collect_list(span).alias("new")
    )
    strict_spans_sql = f"""transform(filter(mentions, m -> m.kind <> '{INVALID_KIND}'),
        m -> named_struct('start', m.start, 'end', m.end, 'kind', m.kind, 'confidence', 1D, 'is_strict', true))"""
    joined = join_lookup(
        scanned.selectExpr(ROW_ID_COLUMN, "doc_id", f"{strict_spans_sql} AS strict"),
        materialize(inferred_spans),
        [ROW_ID_COLUMN],
    )
    return joined.selectExpr(
        "doc_id", "sort_array(concat(strict, coalesce(new, array()))) AS spans"
    )


def _extract_mentions(text: Column) -> Column:
    @arrow_udf(from_arrow_type(MENTIONS_TYPE))
    def find_mentions_udf(texts: pa.Array) -> pa.Array:
        return pa.array([find_mentions(text.as_py()) for text in texts], MENTIONS_TYPE)

    return find_mentions_udf(text)


def _build_pattern_graph(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Return edges with ``pattern``, ``instance`` and ``shape``, plus ``kind`` and ``confidence`` for seeds."""
    edges = mentions.selectExpr(
        "explode_outer(patterns) AS pattern", "instance", "shape", "kind"
    ).distinct()
    edges = edges.withColumn("is_candidate", col("kind").isNull())
    if seeds is not None:
        seed_labels = seeds.groupBy(xxhash64("value").alias("instance")).agg(
            F.max("kind").alias("given")
        )
        edges = join_lookup(edges, materialize(seed_labels), ["instance"]).withColumn(
            "kind", coalesce("kind", "given")
        )
    return edges.drop("given").withColumn(
        "confidence", when(col("kind").isNotNull(), 1.0)
    )


def _bootstrap_labels(edges: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Propagate labels and materialize the ``kind`` and ``confidence`` of each labelled candidate ``instance``."""
    for _ in range(bootstrap.max_hops):
        edges = materialize(edges)
        patterns = materialize(_find_confident_patterns(edges, bootstrap))
        unlabelled_edges = edges.where("kind IS NULL").drop("kind", "confidence")
        new_labels = materialize(
            _select_most_likely_kind(
                join_lookup(unlabelled_edges, patterns, ["pattern", "shape"], "inner")
            )
        )
        if new_labels.isEmpty():
            break
        label_updates = {
            name: coalesce(name, f"best.{name}") for name in ("kind", "confidence")
        }
        edges = (
            join_lookup(edges, new_labels, ["instance"])
            .withColumns(label_updates)
            .drop("best")
        )
    return materialize(
        _select_most_likely_kind(
            edges.where("is_candidate AND kind IS NOT NULL")
        ).select("instance", "best.*")
    )


def _select_most_likely_kind(edges: DataFrame) -> DataFrame:
    return edges.groupBy("instance").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )


def _find_confident_patterns(edges: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return each ``pattern`` that meets the confidence threshold, with its best-supported ``kind`` and ``shape``."""
    by_kind = edges.where("pattern IS NOT NULL").groupBy("pattern", "kind", "shape")
    support_stats = by_kind.agg(
        F.sum("confidence").alias("support"),
        F.sum(
            when(col("kind").isNull(), bootstrap.unknown_weight).otherwise(1.0)
        ).alias("instances"),
    )
    scored = support_stats.groupBy("pattern").agg(
        F.max(struct("support", "kind", "shape")).alias("best"),
        F.sum("instances").alias("instances"),
    )
    confidence = F.round(
        try_divide("best.support", col("instances") + bootstrap.doubt), 9
    )
    patterns = scored.select(
        "pattern", "best.kind", "best.shape", confidence.alias("confidence")
    )
    return patterns.where(
        (patterns.confidence >= bootstrap.min_confidence)
        & (patterns.kind != INVALID_KIND)
    )
