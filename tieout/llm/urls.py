"""Allow or block pages by URL, using a small set of explicit rules first and then a blocklist of any size.

A Bloom filter over the blocklist's canonical URLs rules out nearly all pages without a shuffle. Only
candidate matches are shuffled, once per distinct URL, for a hash join with the blocklist.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    upper,
    when,
)

from tieout.llm.bloom import BlockedBloomFilter, BloomFilterSize
from tieout.llm.expressions import ascii_lower, bind_once, null_to_empty
from tieout.operators.skew import join_lookup
from tieout.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Tracking query parameters, which do not identify the page.
TRACKING_PARAM_PATTERN = r"(?i)(?<![^&])(?:utm_\w+|gclid|fbclid|msclkid|ref)=[^&]*"
PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
# Percent-encoded letters, digits and "-._~", which are equivalent to their decoded forms (RFC 3986).
UNRESERVED_ESCAPE_PATTERN = "(?i)%(?:[46][1-9A-F]|[57][0-9A]|3[0-9]|2[DE]|5F|7E)"


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or self.host != self.host.lower():
            raise ValueError(f"a rule says {ALLOW} or {BLOCK} of a lower-case host")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Return the lowercased text between the first ``://`` and the path, or an empty string if there is no ``://``."""
    return ascii_lower(regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, ``www.``, default port, fragment, tracking parameters and redundant
    escapes, dots and slashes. Resolves ``..`` segments and sorts the remaining query parameters.
    """

    def canonicalize(normalized_url: Column) -> Column:
        host = regexp_replace(
            extract_host(normalized_url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
        )
        path = bind_once(
            regexp_replace(extract_path(normalized_url), r"/\.?(?=/|\z)", ""),
            _resolve_dot_segments,
        )
        query = regexp_replace(
            regexp_extract(normalized_url, r"^[^?#]*\?([^#]*)", 1),
            TRACKING_PARAM_PATTERN,
            "",
        )
        parameters = array_join(sort_array(array_remove(split(query, "&"), "")), "&")
        return when(
            host != "", rtrim(concat(host, path, lit("?"), parameters), lit("?"))
        )

    return bind_once(_normalize_escapes(url), canonicalize)


def _normalize_escapes(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize(part: Column) -> Column:
        hex_code = part.substr(2, 2)
        rest = substr(part, lit(4))
        decoded = when(
            part.rlike(f"^{UNRESERVED_ESCAPE_PATTERN}"),
            concat(unhex(hex_code).cast("string"), rest),
        )
        return decoded.when(
            part.rlike(f"^{PERCENT_ESCAPE_PATTERN}"),
            concat(lit("%"), upper(hex_code), rest),
        ).otherwise(part)

    parts = transform(split(url, f"(?={PERCENT_ESCAPE_PATTERN})"), normalize)
    return when(url.contains("%"), array_join(parts, "")).otherwise(url)


def _resolve_dot_segments(path: Column) -> Column:
    """Resolve ``..`` segments by scanning the path in reverse. ``owed`` counts the parent segments left to skip."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        skip_count = acc["owed"] + when(segment == "..", 1).otherwise(-1)
        tail = when(skip_count < 0, concat(lit("/"), segment, acc["tail"])).otherwise(
            acc["tail"]
        )
        return struct(greatest(skip_count, lit(0)).alias("owed"), tail.alias("tail"))

    segments = reverse(array_remove(split(path, "/"), ""))
    resolved = aggregate(
        segments, struct(lit(0).alias("owed"), lit("").alias("tail")), merge_segment
    )
    return when(path.contains("/.."), resolved["tail"]).otherwise(path)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    size: BloomFilterSize = BloomFilterSize(),
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.

    Both inputs need a ``url`` column. The longest matching rule takes precedence, and block rules win ties.
    If no rule matches, ``rule`` is null and the page is blocked if its canonical URL is on the blocklist.

    A null URL or one without ``://`` has an empty host and path, and is never listed. Duplicate pages
    are each classified, blocklist entries are deduplicated, an empty blocklist blocks nothing, empty
    ``pages`` produces no rows, and extra columns are ignored.
    """
    url = null_to_empty("url")
    join_key = "canonical_url"
    blocked_urls = materialize(
        blocklist.select(canonical_url(url).alias(join_key)).distinct()
    ).dropna()
    url_columns = [
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical_url(url).alias(join_key),
    ]
    probed = BlockedBloomFilter.of(blocked_urls, join_key, size).probe(
        pages.select("page_id", *url_columns), join_key, "passed"
    )
    probe_results = materialize(probed)

    candidates = probe_results.filter("passed")
    matched_urls = blocked_urls.join(
        candidates.select(join_key).distinct().hint("shuffle_hash"), join_key
    )
    checked = join_lookup(
        candidates,
        materialize(matched_urls.withColumn("listed", lit(True))),
        [join_key],
    )
    all_pages = (
        probe_results.filter("NOT passed")
        .unionByName(checked, allowMissingColumns=True)
        .fillna({"listed": False})
    )
    return all_pages.withColumn("ruling", _matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", when(col("listed"), BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        join_key,
        "listed",
    )


def _matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the highest-priority matching ``rule`` and its ``verdict``, or null if none matches."""
    result_type = "struct<rule: string, verdict: string>"
    matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name), lit(rule.verdict)).cast(result_type),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return coalesce(*matches, lit(None).cast(result_type))
