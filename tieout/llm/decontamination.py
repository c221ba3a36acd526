"""Detect benchmark items in documents, including reformatted or lightly edited copies.

Every item-sized window of every text is fingerprinted with SimHash, and a multi-index hash table returns
all items within a Hamming radius of it (:mod:`tieout.llm.window_index`). Candidates are verified by the
exact weighted Jaccard similarity of their word shingles. Shingles shared by many items are down-weighted,
so boilerplate instructions repeated across a benchmark contribute little.

The benchmark is broadcast in blocks of bounded size, and each block takes one pass over the documents.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    log1p,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tieout.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    make_temp_column_name,
    join_decision,
)
from tieout.llm.expressions import sanitize_utf8, map_sliding_windows
from tieout.llm.window_index import MAX_WINDOW_SIZE, WindowIndex
from tieout.operators.frames import union_by_name
from tieout.operators.skew import join_lookup
from tieout.runtime.scratch import materialize

# Word separators: any character, ASCII or not, other than a letter, digit or underscore.
ASCII_TO_SPACE = bytes(
    byte if byte > 127 or re.match(r"\w", chr(byte)) else ord(" ")
    for byte in range(256)
)
NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7F\w]")
# A passage is indexed only if its mean shingle weight is at least this fraction of its item's highest.
DISTINCTIVE_SHINGLE_FRACTION = 0.5
WORDS_PER_BATCH = 2**16
# Appended to each text so that one slightly shorter than an item still has a window. Never matches a real word.
PADDING_TOKENS = [b"#%d" % n for n in range(8)]
MATCHES_TYPE = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), ("similarity", pa.float64()), ("start", pa.int64())]
    )
)


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: the candidate Hamming ``radius``, verification criteria and approximate passages per block.

    An item longer than ``passage_words`` is split into passages of that length with 50% overlap. A verbatim
    excerpt of one and a half passages is therefore found, unless it is mostly boilerplate shared by many
    items. Lower the length to catch partial quotations.
    """

    radius: int = 11
    shingle_words: int = 3
    min_similarity: float = 0.5
    block_passages: int = 5000
    passage_words: int = 128

    def __post_init__(self):
        if self.radius < 0 or self.shingle_words < 2 or self.min_similarity <= 0:
            raise ValueError(
                "a search needs a radius, shingles of two words or more, and a positive similarity"
            )
        if (
            not self.shingle_words <= self.passage_words <= MAX_WINDOW_SIZE
            or self.block_passages < 1
        ):
            raise ValueError(
                f"a passage has from one shingle to {MAX_WINDOW_SIZE} words, and a block at least one passage"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``matches`` against a benchmark of ``item_id`` and ``text``.

    There is one match per item found, ordered by item, with the best ``similarity`` and the ``start`` word
    offset of that window. Ties go to the earliest window. Words are runs of letters and digits, compared
    case-insensitively. Items with a null text or fewer words than a shingle never match.

    A null document text is treated as empty and matches nothing. Texts are never truncated. Duplicate rows
    each get a result, while duplicate items count once. An empty benchmark matches nothing, empty input
    returns no rows, and other columns are ignored.
    """
    return _with_matches(
        docs.select("doc_id", "text"), benchmark, config, "matches"
    ).drop("text")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, keeping all columns."""
    matches_col = make_temp_column_name()
    return (
        _with_matches(docs, benchmark, config, matches_col)
        .where(size(matches_col) == 0)
        .drop(matches_col)
    )


def _tokenize(text: str) -> list[bytes]:
    normalized = (
        text.lower()
        if text.isascii()
        else NON_ASCII_SEPARATOR.sub(" ", text.casefold())
    )
    return normalized.encode().translate(ASCII_TO_SPACE).split()


def _passages(benchmark: DataFrame, config: SearchConfig) -> DataFrame:
    @arrow_udf("array<string>")
    def tokenize_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(_tokenize, texts.to_pylist()), pa.list_(pa.string()))

    items_df = benchmark.select(
        col("item_id").cast("long"), tokenize_udf(sanitize_utf8("text")).alias("words")
    )
    last_start_sql = f"greatest(size(words) - {config.passage_words}, 0)"
    starts_sql = f"array_union(sequence(0, {last_start_sql}, {config.passage_words // 2}), array({last_start_sql}))"
    passages_sql = (
        f"transform({starts_sql}, at -> slice(words, at + 1, {config.passage_words}))"
    )
    passages_df = items_df.selectExpr(
        "item_id",
        "xxhash64(item_id, words) AS item",
        f"explode({passages_sql}) AS words",
    )
    return passages_df.where(size("words") >= config.shingle_words).distinct()


def _explode_shingles(config: SearchConfig) -> Column:
    shingles = map_sliding_windows(
        col("words"), config.shingle_words, lambda window, pos: concat_ws(" ", *window)
    )
    return explode(shingles).alias("shingle")


def _filter_distinctive_passages(
    passages: DataFrame, shared_shingles: DataFrame, config: SearchConfig
) -> DataFrame:
    """Drop passages made up mostly of ``shared_shingles`` and materialize. Each item keeps its highest-weighted passage."""
    keys = ["item", "passage"]
    keyed_df = passages.withColumn("passage", xxhash64("words"))
    shingles_df = join_lookup(
        keyed_df.select(*keys, _explode_shingles(config)),
        shared_shingles.select("shingle", "weight"),
        ["shingle"],
    )
    weights_df = materialize(
        shingles_df.groupBy(*keys).agg(
            expr("round(avg(coalesce(weight, 1)), 9) AS weight")
        )
    )
    max_weights_df = materialize(
        weights_df.groupBy("item").agg(F.max("weight").alias("heaviest"))
    )
    distinctive_df = join_lookup(weights_df, max_weights_df, ["item"]).where(
        f"weight >= {DISTINCTIVE_SHINGLE_FRACTION} * heaviest"
    )
    return materialize(keyed_df.join(distinctive_df, keys, "semi"))


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig, output_col: str
) -> DataFrame:
    """Add matches as ``output_col``. Block 0 is scanned lazily; other blocks run up front and only their hits are materialized."""
    passages = materialize(_passages(benchmark, config))
    counts_df = passages.selectExpr(
        "count(*)", "count(DISTINCT item)", "count(DISTINCT struct(item_id))"
    )
    n_passages, n_texts, n_items = counts_df.first()
    n_blocks = n_passages // config.block_passages + 1
    blocks_df = passages.withColumn(
        "block", pmod(xxhash64("item_id", "words"), lit(n_blocks))
    )

    by_shingle = blocks_df.select(
        "item_id", "block", _explode_shingles(config)
    ).groupBy("shingle")
    shingle_counts_df = by_shingle.agg(
        count_distinct("item_id").alias("items"), collect_set("block").alias("blocks")
    )
    idf_weight = log1p(n_items / col("items")) / log1p(lit(n_items))
    shared_shingles = materialize(
        shingle_counts_df.where("items > 1").withColumn("weight", idf_weight)
    )
    if n_passages > n_texts:
        blocks_df = _filter_distinctive_passages(blocks_df, shared_shingles, config)

    def match_block(block_id: int) -> Column:
        block_df = blocks_df.where(col("block") == block_id).select("item_id", "words")
        block_passages = [
            (item_id, [word.encode() for word in words])
            for item_id, words in block_df.collect()
        ]
        weights_df = shared_shingles.where(array_contains("blocks", block_id)).select(
            "shingle", "weight"
        )
        weights = {shingle.encode(): weight for shingle, weight in weights_df.collect()}
        broadcast_block = benchmark.sparkSession.sparkContext.broadcast(
            (block_passages, weights)
        )

        @arrow_udf(from_arrow_type(MATCHES_TYPE))
        def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scanner = _PassageScanner(*broadcast_block.value, config)
            for texts in batches:
                yield pa.array(
                    list(scanner.scan(text.as_py() for text in texts)), MATCHES_TYPE
                )

        return scan_udf(sanitize_utf8("text"))

    def materialize_hits(block_id: int) -> DataFrame:
        scanned_df = docs.select(
            *doc_key_exprs(), match_block(block_id).alias("matches")
        )
        return materialize(
            scanned_df.selectExpr(*DOC_KEY_COLUMNS, "explode_outer(matches) AS hit")
        ).where("hit IS NOT NULL")

    precomputed_hits = array()
    if n_blocks > 1:
        hits_df = (
            union_by_name(map(materialize_hits, range(1, n_blocks)))
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(collect_set("hit").alias("hits"))
        )
        docs, precomputed_hits = join_decision(
            docs, materialize(hits_df), "hits", output_col, "left"
        ), coalesce(output_col, precomputed_hits)
    return docs.withColumn(
        output_col, _best_match_per_item(concat(precomputed_hits, match_block(0)))
    )


def _best_match_per_item(matches: Column) -> Column:
    def keep_first_per_item(acc: Column, entry: Column) -> Column:
        is_new_item = (size(acc) == 0) | ~get(acc, size(acc) - 1)["item_id"].eqNullSafe(
            entry["match"]["item_id"]
        )
        return when(is_new_item, array_append(acc, entry["match"])).otherwise(acc)

    sortable_matches = transform(
        matches, lambda m: struct(m["item_id"], -m["similarity"], m.alias("match"))
    )
    return aggregate(
        sort_array(sortable_matches),
        array().cast(from_arrow_type(MATCHES_TYPE)),
        keep_first_per_item,
    )


class _PassageScanner:
    """Scans texts for the passages of one block. Shingles missing from ``weights`` have a weight of 1."""

    def __init__(
        self,
        passages: Sequence[tuple[int, list[bytes]]],
        weights: Mapping[bytes, float],
        config: SearchConfig,
    ):
        self._passages = passages
        self._weights = weights
        self._search = config
        self._index = WindowIndex([words for _, words in passages], config.radius)

    def scan(self, texts: Iterable[str]) -> Iterator[list[tuple]]:
        """Yield each text's matches. Texts are concatenated so that short ones are also fingerprinted in batches."""
        words, starts = [], []
        for text in texts:
            starts.append(len(words))
            words += _tokenize(text) + PADDING_TOKENS
            if len(words) >= WORDS_PER_BATCH:
                yield from self._scan_together(words, starts)
                words, starts = [], []
        yield from self._scan_together(words, starts)

    def _scan_together(
        self, words: list[bytes], starts: list[int]
    ) -> Iterator[list[tuple]]:
        ends = [*starts[1:], len(words)]
        candidates = set()
        for first, last, passage_idx, offset in self._index.candidates(words):
            text_idx = bisect_right(starts, first) - 1
            if last < ends[text_idx]:
                candidates.add(
                    (text_idx, max(first - offset, starts[text_idx]), passage_idx)
                )

        best_matches: list[dict[int, tuple[float, int]]] = [{} for _ in starts]
        for text_idx, start, passage_idx in sorted(candidates):
            item_id, passage_words = self._passages[passage_idx]
            best_similarity, _ = best_matches[text_idx].get(item_id, (0.0, 0))
            if best_similarity < 1:
                end = min(
                    start + len(passage_words), ends[text_idx] - len(PADDING_TOKENS)
                )
                similarity = self._similarity(passage_words, words[start:end])
                if (
                    similarity > best_similarity
                    and similarity >= self._search.min_similarity
                ):
                    best_matches[text_idx][item_id] = (
                        similarity,
                        start - starts[text_idx],
                    )
        return (
            [(item_id, *match) for item_id, match in text_matches.items()]
            for text_matches in best_matches
        )

    def _similarity(self, left_words: list[bytes], right_words: list[bytes]) -> float:
        def count_shingles(words: list[bytes]) -> Counter:
            return Counter(
                map(
                    b" ".join,
                    zip(*(words[n:] for n in range(self._search.shingle_words))),
                )
            )

        def sum_weights(counts: Counter) -> float:
            return sum(
                count * self._weights.get(shingle, 1.0)
                for shingle, count in counts.items()
            )

        left_counts = count_shingles(left_words)
        right_counts = count_shingles(right_words)
        return sum_weights(left_counts & right_counts) / sum_weights(
            left_counts | right_counts
        )
