"""Heuristic quality filters, run as a cascade that short-circuits on the first rule to reject a document.

Each rule's cost and rejection rate are profiled on a sample, and the rules run in descending order of
rejections per unit cost. The order affects only performance and which rule is reported when several
fail. It never affects whether a document is kept.

The cascade is a single projection of built-in expressions, so there is no shuffle and no risk of skew.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    reflect,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tieout.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    bind_once,
    null_to_empty,
    map_sliding_windows,
    extract_words,
)

REPEAT_NGRAM_SIZE = 3
SAMPLE_ROWS = 2000


def _filter_repeated_values(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose ``key`` occurs more than once. The key must be a prefix of their sort key."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return bind_once(sort_array(values), filter_adjacent_duplicates)


def _count_repeated_ngram_words(words: Column) -> Column:
    # Integers sort cheaply, so pack hash (high bits) and position (low bits) to prefilter before comparing words.
    packed_hashes = map_sliding_windows(
        words,
        REPEAT_NGRAM_SIZE,
        lambda window, pos: shiftleft(xxhash64(*window), 32) + pos,
    )
    candidates = _filter_repeated_values(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    positions = transform(
        candidates, lambda packed: packed.bitwiseAND(2**31 - 1).cast("int")
    )

    def build_ngram_struct(pos: Column) -> Column:
        return struct(
            concat_ws(" ", *(words[pos + i] for i in range(REPEAT_NGRAM_SIZE))).alias(
                "words"
            ),
            pos.alias("at"),
        )

    repeated_ngrams = _filter_repeated_values(
        transform(positions, build_ngram_struct), lambda ngram: ngram["words"]
    )
    covered_positions = transform(
        repeated_ngrams["at"],
        lambda pos: array(*(pos + i for i in range(REPEAT_NGRAM_SIZE))),
    )
    return size(array_distinct(flatten(covered_positions)))


def _lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


# Count expressions by signal name, each built from the text and its words. Blank lines are excluded.
SIGNALS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(array_join(words, "")),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    "n_non_letters": lambda text, words: regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
    "n_lines": lambda text, words: size(_lines(text)),
    "n_dup_lines": lambda text, words: bind_once(_lines(text), _count_duplicates),
    "n_repeat_words": lambda text, words: _count_repeated_ngram_words(words),
}


@dataclass(frozen=True)
class QualitySignals:
    """A document's ``SIGNALS`` by name. Signals not precomputed in ``known`` are computed at each use."""

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        return (
            self.known[name]
            if name in self.known
            else SIGNALS[name](self.text, self.words).cast("long")
        )


@dataclass(frozen=True)
class QualityRule:
    """A named predicate for rejecting documents. A null result does not reject the document."""

    name: str
    rejects: Callable[[QualitySignals], Column]


TOO_SHORT = QualityRule("too_short", lambda s: s["n_words"] < 50)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", lambda s: 100 * s["n_repeat_words"] > 50 * s["n_words"]
)
STANDARD_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule("repeated_lines", lambda s: 100 * s["n_dup_lines"] > 50 * s["n_lines"]),
    QualityRule("many_symbols", lambda s: 100 * s["n_symbols"] > 10 * s["n_words"]),
    QualityRule(
        "few_letters", lambda s: 100 * s["n_non_letters"] > 40 * s["word_chars"]
    ),
    QualityRule("shouting", lambda s: 100 * s["n_capitals"] > 50 * s["word_chars"]),
    QualityRule(
        "odd_word_length",
        lambda s: bind_once(
            try_divide(s["word_chars"], s["n_words"]),
            lambda avg_length: ~avg_length.between(2, 15),
        ),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: QualityRule
    rejection_rate: float
    nanoseconds: float

    @property
    def rejections_per_cost(self) -> float:
        return self.rejection_rate / max(self.nanoseconds, 1.0)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    sample_rows: int = SAMPLE_ROWS,
    precomputed: Sequence[str] = (),
) -> list[RuleProfile]:
    """Profile each rule on about ``sample_rows`` documents and sort by descending rejections per unit cost.

    Each rule is timed on the executors, so its cost excludes scanning, scheduling and the
    ``precomputed`` signals. Ties, such as on empty input, preserve the original rule order.
    """

    def measure_rules(signals: QualitySignals) -> Column:
        nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
        fields = [nano_time.alias("clock_0")]
        for i, rule in enumerate(rules):
            fields += [
                rule.rejects(signals).alias(f"rejects_{i}"),
                nano_time.alias(f"clock_{i + 1}"),
            ]
        return struct(*fields)

    if not rules:
        return []
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    measurements = sample.select(
        _bind_signals(precomputed, measure_rules).alias("trial")
    ).select("trial.*")
    mean_exprs = [
        f"array(avg(int(rejects_{i} <=> true)), avg(clock_{i + 1} - clock_{i}))"
        for i in range(len(rules))
    ]
    rule_stats = zip(rules, measurements.selectExpr(*mean_exprs).first())
    profiles = [
        RuleProfile(rule, rate or 0.0, cost or 0.0) for rule, (rate, cost) in rule_stats
    ]
    return sorted(profiles, key=lambda profile: -profile.rejections_per_cost)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the signals listed in ``report``, ``kept`` and the ``rejected_by`` rule for each input row.

    Null text has no words. Text is never truncated, duplicate rows are each evaluated, empty input
    returns no rows, and extra columns are ignored.
    """
    profiles = profile_rules(docs, rules, sample_rows, report)

    def build_result(signals: QualitySignals) -> Column:
        return struct(
            *(signals[name].alias(name) for name in report),
            _first_rejecting_rule(profiles, signals).alias("rejected_by"),
        )

    evaluated = docs.select(
        "doc_id", _bind_signals(report, build_result).alias("verdict")
    ).select("doc_id", "verdict.*")
    return evaluated.select(
        "doc_id", *report, col("rejected_by").isNull().alias("kept"), "rejected_by"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    profiles = profile_rules(docs, rules, sample_rows)
    return docs.filter(
        _bind_signals(
            (), lambda signals: _first_rejecting_rule(profiles, signals)
        ).isNull()
    )


def _bind_signals(
    precomputed: Sequence[str], build_expr: Callable[[QualitySignals], Column]
) -> Column:
    """Apply ``build_expr`` to a row's signals, tokenizing and evaluating the ``precomputed`` signals only once."""
    text = null_to_empty("text")

    def bind_counts(words: Column) -> Column:
        counts = array(*(QualitySignals(text, words)[name] for name in precomputed))
        return bind_once(
            counts,
            lambda bound: build_expr(
                QualitySignals(
                    text, words, {name: bound[i] for i, name in enumerate(precomputed)}
                )
            ),
        )

    return bind_once(extract_words(text), bind_counts)


def _first_rejecting_rule(
    profiles: Sequence[RuleProfile], signals: QualitySignals
) -> Column:
    """Return the name of the first rejecting rule. ``coalesce`` short-circuits, so later rules are skipped."""
    rejection_exprs = [
        when(profile.rule.rejects(signals), profile.rule.name) for profile in profiles
    ]
    return coalesce(*rejection_exprs, lit(None).cast("string"))
