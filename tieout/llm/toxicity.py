"""Score texts for toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The feature lexicon is learned from the labelled data, so it covers the languages in that data. To prevent
target leakage, the training rows are split into folds, and each row's features are computed with a lexicon
learned from the other folds. The trees are cross-fitted the same way: each fold is held out from one
ensemble and then scored by it, so every label is used for both training and calibration.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tieout.llm.expressions import sanitize_utf8, map_sliding_windows
from tieout.llm.toxicity_features import STEM_LENGTHS, Lexicon, normalize_words
from tieout.operators.frames import union_by_name
from tieout.operators.skew import join_lookup
from tieout.runtime.scratch import materialize
from tieout.runtime.threads import map_concurrently

NUM_FOLDS = 4
FAMILY_SHINGLE_WORDS = 5
ROWS_PER_TASK = 50_000
# A term's weight measures how far its toxic rate, minus this many standard errors, exceeds the base rate.
CONFIDENCE_Z_SCORE = 2.5
MIN_TERM_WEIGHT = 0.2
# An isotonic fit is a step function. Blend in this fraction of the uncalibrated probability to break ties.
UNCALIBRATED_SCORE_WEIGHT = 0.001


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_rows`` labelled rows are sampled, by id hash. All rows are scored."""

    max_rows: int = 20_000
    max_terms: int = 5000
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Unless trained on both classes, it has no trees and always predicts ``base_rate``."""

    base_rate: float
    lexicon: Mapping[str, float] | None = None
    ensembles: Sequence[GBTClassificationModel] = ()
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, its toxicity probability based only on its text.

        Null text is scored as an empty string. Texts are never truncated, identical texts get identical
        scores, empty input produces no rows, and extra columns are ignored.
        """
        if not self.ensembles:
            return docs.select("doc_id", lit(self.base_rate).alias("score"))
        features = docs.select("doc_id", _build_feature_vector([self.lexicon], lit(0)))
        predictions = self.calibration.transform(_with_margin(self.ensembles, features))
        score = (
            1 - UNCALIBRATED_SCORE_WEIGHT
        ) * predictions.calibrated + UNCALIBRATED_SCORE_WEIGHT / (
            1 + exp(-2 * predictions.margin)
        )
        return predictions.select("doc_id", score.alias("score"))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` appears in ``labels`` with a ``toxic`` value of 0 or 1.

    Null ids and labels are skipped, and a document with conflicting labels is treated as toxic. Only one
    document per near-duplicate family is used, so that its incidental words don't enter the lexicon.
    """
    examples = materialize(_build_training_examples(docs, labels, config.max_rows))
    label_counts = examples.groupBy("fold", "label").count().collect()
    n_examples = sum(count for _, _, count in label_counts)
    base_rate = sum(label * count for _, label, count in label_counts) / max(
        n_examples, 1
    )
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    *out_of_fold_lexicons, lexicon = _learn_lexicons(
        examples, base_rate, config.max_terms
    )
    features = materialize(
        examples.select(
            "family",
            "fold",
            "label",
            _build_feature_vector(out_of_fold_lexicons, col("fold")),
        )
    )
    df = features.coalesce(n_examples // ROWS_PER_TASK + 1).sortWithinPartitions(
        "family"
    )
    if all(
        sum(label == target for _, label, _ in label_counts) > 1 for target in (0, 1)
    ):
        splits = [
            (df.filter(df.fold != fold), df.filter(df.fold == fold))
            for fold in range(NUM_FOLDS)
        ]
    else:
        # A class that appears in only one fold cannot be held out.
        splits = [(df, df)]
    ensembles = map_concurrently(
        docs.sparkSession, lambda split: _fit_gbt(split[0], config), splits
    )
    margins = union_by_name(
        _with_margin([ensemble], holdout)
        for ensemble, (_, holdout) in zip(ensembles, splits)
    )
    calibration = IsotonicRegression(
        featuresCol="margin", predictionCol="calibrated"
    ).fit(margins)
    return ToxicityModel(base_rate, lexicon, ensembles, calibration)


def _fit_gbt(df: DataFrame, config: TrainingConfig) -> GBTClassificationModel:
    return GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        maxBins=128,
        minWeightFractionPerNode=0.005,
        seed=0,
    ).fit(df)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return one ``text`` and ``label`` per ``family``, a group of sampled texts with the same minimum shingle hash."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("label")
    )
    sampled = materialize(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = join_lookup(
        docs.select("doc_id", sanitize_utf8("text").alias("text")),
        sampled,
        ["doc_id"],
        "inner",
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    shingle_hashes = map_sliding_windows(
        F.split("text", r"\s+"),
        FAMILY_SHINGLE_WORDS,
        lambda window, index: xxhash64(*window),
    )
    family = xxhash64(coalesce(array_min(shingle_hashes), xxhash64("text")))
    representative = F.min(struct(xxhash64("text"), "text", "label")).alias("pick")
    examples = (
        deduplicated.withColumn("family", family).groupBy("family").agg(representative)
    )
    return examples.selectExpr(
        "family", f"int(pmod(family, {NUM_FOLDS})) AS fold", "pick.text", "pick.label"
    )


def _learn_lexicons(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list[dict[str, float]]:
    """Return the out-of-fold term weights for each fold, followed by the weights learned from all folds.

    Within a text, a stem counts once per distinct word that starts with it. A term needs at least two toxic texts.
    """

    @arrow_udf("array<string>")
    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            (list(set(normalize_words(text.as_py())[0])) for text in texts),
            pa.list_(pa.string()),
        )

    stems_sql = ", ".join(
        f"IF(length(word) >= {length}, left(word, {length}), NULL)"
        for length in STEM_LENGTHS
    )
    words = examples.select(
        "family", "fold", "label", explode(extract_distinct_words("text")).alias("word")
    )
    occurrences = words.selectExpr(
        "*", f"explode(array(word || ' ', {stems_sql})) AS term"
    )

    def compute_out_of_fold_weight(fold: int) -> Column:
        is_training = col("fold") != fold
        toxic_family = when(is_training & (col("label") == 1), col("family"))
        n_toxic = F.count(toxic_family)
        n_total = count_if(is_training)
        # Lower bound of the Wilson score interval.
        error_margin = CONFIDENCE_Z_SCORE * sqrt(
            n_toxic * (n_total - n_toxic) / greatest(n_total, lit(1))
            + CONFIDENCE_Z_SCORE**2 / 4
        )
        lower_bound = (n_toxic + CONFIDENCE_Z_SCORE**2 / 2 - error_margin) / (
            n_total + CONFIDENCE_Z_SCORE**2
        )
        return when(
            F.min(toxic_family) < F.max(toxic_family),
            (lower_bound - base_rate) / (1 - base_rate),
        ).otherwise(0.0)

    weights = array(*map(compute_out_of_fold_weight, range(NUM_FOLDS + 1))).alias(
        "weights"
    )
    predictive_terms = (
        occurrences.filter("term IS NOT NULL")
        .groupBy("term")
        .agg(weights)
        .filter(array_max("weights") >= MIN_TERM_WEIGHT)
    )
    top_terms = predictive_terms.orderBy(array_max("weights").desc(), "term").take(
        max_terms
    )
    return [
        {
            term: fold_weights[i]
            for term, fold_weights in top_terms
            if fold_weights[i] >= MIN_TERM_WEIGHT
        }
        for i in range(NUM_FOLDS + 1)
    ]


def _build_feature_vector(
    lexicons: Sequence[Mapping[str, float]], lexicon_index: Column
) -> Column:
    """Build the feature vector for each row's text using the lexicon at ``lexicon_index``."""

    @arrow_udf("array<double>")
    def extract_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        compiled_lexicons = [Lexicon(weights) for weights in lexicons]
        for texts, indices in batches:
            rows = [
                compiled_lexicons[index].features(text.as_py())
                for text, index in zip(texts, indices.to_pylist())
            ]
            yield pa.array(rows, pa.list_(pa.float64()))

    return array_to_vector(
        extract_features(sanitize_utf8("text"), lexicon_index)
    ).alias("features")


def _with_margin(
    ensembles: Sequence[GBTClassificationModel], df: DataFrame
) -> DataFrame:
    """Add the ensembles' mean ``margin``, which is half the log-odds that the text is toxic."""
    contribution = vector_to_array(col("rawPrediction"))[1] / len(ensembles)
    df = df.withColumn("margin", lit(0.0))
    for ensemble in ensembles:
        df = (
            ensemble.transform(df)
            .withColumn("margin", col("margin") + contribution)
            .select(df.columns)
        )
    return df
