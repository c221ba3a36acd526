"""Detect PII identifiers in a text: strict format matches, and candidates that must be confirmed by context."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import xxhash

PII_KINDS = ("email", "ip", "card", "phone")
# Matches the format of a kind but fails validation, such as 16 digits with a wrong check digit.
INVALID_KIND = "invalid"
# A context pattern learned from one shape only applies to candidates of that shape.
SHAPE_BY_KIND = {
    "email": "mailbox",
    "ip": "network",
    "card": "long_number",
    "phone": "number",
}

EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CANDIDATE_PATTERN = re.compile(
    r"""(?<![\w.+-])(?:
        (?P<mailbox> [\w.+-]{1,64} (?:@ | \ ?[\[(]at[\])]\ ?) [\w-]{1,63}
                     (?: (?:\. | \ ?[\[(]dot[\])]\ ?) [\w-]{1,63}){0,8})
      | (?P<network> (?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4} | [0-9]{1,3}(?:\[\.\][0-9]{1,3}){3})
      | (?P<long_number> [0-9*X]{4}(?:[ .-]?[0-9*X]){8,14}[0-9])
      | (?P<number> \(?[0-9](?:[ ()./-]{0,2}[0-9]){6,11})
      | (?P<code> (?=[A-Za-z_-]{0,63}[0-9])[A-Za-z0-9][A-Za-z0-9_-]{4,62}[A-Za-z0-9])
    )(?!\w)""",
    re.VERBOSE,
)
PREFILTER_PATTERN = re.compile(r"[0-9@(\[]")
CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")
CONTEXT_CHARS = 60
# Matches the seed of Spark's xxhash64, so Python and Spark compute the same instance hash for a value.
HASH_SEED = 42


class Mention(NamedTuple):
    """A span with offsets in code points. ``kind`` is None for a candidate, and ``instance`` is a hash of the span's text."""

    start: int
    end: int
    kind: str | None
    shape: str
    instance: int
    patterns: list[str]


def find_mentions(text: str) -> list[Mention]:
    """Return all strict matches, plus the candidates that overlap none of them. Runs in linear time."""
    if not PREFILTER_PATTERN.search(text):
        return []
    spans = list(_find_strict_matches(text))
    matched_mask = bytearray(len(text))
    for start, end, *_ in spans:
        matched_mask[start:end] = b"\1" * (end - start)
    spans += [
        (*m.span(), None, m.lastgroup)
        for m in CANDIDATE_PATTERN.finditer(text)
        if not any(matched_mask[m.start() : m.end()])
    ]
    return [
        Mention(
            start,
            end,
            kind,
            shape,
            _hash_instance(text[start:end]),
            _extract_context_patterns(text, start, end),
        )
        for start, end, kind, shape in spans
    ]


def _find_strict_matches(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Yield the leftmost non-overlapping matches of each kind."""
    # Scanning backwards from each @ gives the same matches as a left-to-right scan, without its quadratic worst case.
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end(), "email", SHAPE_BY_KIND["email"]
    for match in IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        yield *match.span(), (
            "ip"
            if all((len(octet), octet) <= (3, "255") for octet in octets)
            else INVALID_KIND
        ), SHAPE_BY_KIND["ip"]
    for match in CARD_PATTERN.finditer(text):
        if 13 <= len(card_digits := _extract_digits(match[0])) <= 19:
            yield *match.span(), (
                "card" if _passes_luhn(card_digits) else INVALID_KIND
            ), SHAPE_BY_KIND["card"]
    for match in PHONE_PATTERN.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield *match.span(), "phone", SHAPE_BY_KIND["phone"]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in digits]


def _passes_luhn(card_digits: list[int]) -> bool:
    return (
        sum(card_digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    ) % 10 == 0


def _hash_instance(value: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(value, HASH_SEED), "big", signed=True)


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the span's context patterns: one word before, two before, two after, and one on each side."""
    words_before = CONTEXT_WORD_PATTERN.findall(
        text[max(0, start - CONTEXT_CHARS) : start].lower()
    )
    words_after = CONTEXT_WORD_PATTERN.findall(text[end : end + CONTEXT_CHARS].lower())
    return [
        " ".join(
            [*words_before[len(words_before) - n_before :], "_", *words_after[:n_after]]
        )
        for n_before, n_after in ((1, 0), (2, 0), (0, 2), (1, 1))
        if n_before <= len(words_before) and n_after <= len(words_after)
    ]
