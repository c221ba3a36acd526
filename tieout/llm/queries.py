"""Queries that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and ``benchmark`` (item_id,
text). Each query returns a flat report with digests in place of long values. For the full output,
such as spans, texts and files, use the operator modules directly.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tieout.llm.chat import ChatTemplate, extract_loss_text, parse_turns
from tieout.llm.decontamination import find_contamination
from tieout.llm.domains import DomainModel, fit_domain_model
from tieout.llm.expressions import nested_literal
from tieout.llm.identifiers import PII_KINDS
from tieout.llm.license_templates import MENTION_TEMPLATES, STANDARD_TEMPLATES
from tieout.llm.licenses import scan_licenses
from tieout.llm.mixing import MixtureConfig, plan_mixture
from tieout.llm.pii import find_pii
from tieout.llm.quality import REPEATED_PHRASES, TOO_SHORT, evaluate_quality
from tieout.llm.simhash import find_near_duplicates
from tieout.llm.tokens import Vocabulary, read_token_shards, write_token_shards
from tieout.llm.toxicity import fit_toxicity_model
from tieout.runtime.scratch import resolve_output_folder

TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_TEMPLATES = MENTION_TEMPLATES[:3]
# Sample half of the corpus without replacement.
LANGUAGE_MIXTURE = MixtureConfig(
    {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}, budget=0.5, max_rate=1.0
)
OTHER_LANGUAGES = "other"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def fit_language_classifier(docs: DataFrame) -> DomainModel:
    """Fit a domain model on the documents with a non-null ``lang``.

    All languages outside the target mixture are grouped into a single domain.
    """
    domain = when(
        ~col("lang").isin(*LANGUAGE_MIXTURE.weights), OTHER_LANGUAGES
    ).otherwise(col("lang"))
    return fit_domain_model(docs.select("doc_id", "text", domain.alias("domain")))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity. A quarter are held out, and their labels are excluded from training."""
    is_held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_table(spark, source, "documents")
    scores = fit_toxicity_model(
        docs, read_table(spark, source, "labels").filter(~is_held_out)
    ).score(docs)
    predicted = (scores.score >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """List the PII spans in each document. The counts and digest cover only strictly formatted spans."""

    def serialize_spans(spans_col: str) -> Column:
        kinds = lit(list(PII_KINDS))
        ranked = transform(
            spans_col,
            lambda s: struct(array_position(kinds, s["kind"]), s.alias("span")),
        )
        entries = transform(
            sort_array(ranked)["span"],
            lambda s: concat_ws(":", s["kind"], s["start"], s["end"]),
        )
        return array_join(entries, ",")

    pii_spans = find_pii(read_table(spark, source, "documents"))
    return pii_spans.withColumn(
        "base", F.filter("spans", lambda span: span["is_strict"])
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base.kind, kind -> kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_KINDS
        ),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component of near-duplicates."""
    components = find_near_duplicates(read_table(spark, source, "documents"))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def mixture_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-document sampling rates to match the target language weights."""
    docs = read_table(spark, source, "documents")
    model = fit_language_classifier(docs)
    top_domain_index = expr("int(array_position(posterior, array_max(posterior))) - 1")
    return plan_mixture(docs, model, LANGUAGE_MIXTURE).select(
        "doc_id",
        get(nested_literal(model.domains, "array<string>"), top_domain_index).alias(
            "domain"
        ),
        F.round(array_max("posterior"), 9).alias("membership"),
        "n_tokens",
        "repeats",
        "rate",
        "copies",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document against the quality rules and report its base signals."""
    evaluated = evaluate_quality(
        read_table(spark, source, "documents"), report=BASE_SIGNALS
    )
    base_failed = TOO_SHORT.rejects(evaluated) | REPEATED_PHRASES.rejects(evaluated)
    return evaluated.select(
        "doc_id", *BASE_SIGNALS, base_failed.alias("base_failed"), "kept"
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    contamination = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with its detected licenses and locate the three most common license mentions."""
    base_indices = [STANDARD_TEMPLATES.index(template) for template in BASE_TEMPLATES]
    scanned = scan_licenses(read_table(spark, source, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(base_indices))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _to_sorted_distinct_string("base.label").alias("base_labels"),
        _to_sorted_distinct_string("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def token_digests(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Write all documents to token shards and compute per-document digests from the written files."""
    return write_and_digest_token_shards(read_table(spark, source, "documents"), dest)


def write_and_digest_token_shards(
    docs: DataFrame, dest: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards to ``dest`` or scratch space, and read back each document's offset, length and CRC-32.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = resolve_output_folder(docs.sparkSession, dest)
    write_token_shards(
        docs, output_dir, Vocabulary(tokenizer_path, EOS_TOKEN_ID, by_word=True)
    )
    return read_token_shards(docs.sparkSession, output_dir, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def compute_chat_digests(
    formatted_chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted chats and compute per-conversation counts and digests for auditing.

    SHA-256 digests of separate parts cannot be merged, so unlike formatting, this step requires each
    conversation to fit in a single column value.
    """
    part = struct(
        "part",
        parse_turns(col("text"), template).alias("turns"),
        extract_loss_text(col("text"), col("loss_spans"), template).alias("loss"),
        length("text").alias("chars"),
    )
    conversations = formatted_chats.groupBy("conv_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    return conversations.selectExpr(
        "*", "flatten(parts.turns) AS turns", "array_join(parts.loss, '') AS loss"
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "aggregate(parts.chars, 0L, (total, chars) -> total + chars) AS formatted_chars",
    )


def _to_sorted_distinct_string(array_col: str) -> Column:
    return array_join(sort_array(array_distinct(array_col)), ",")
