"""Extract dense text features for the toxicity model."""

import re
from bisect import bisect_left
from collections.abc import Mapping
from math import exp

import ahocorasick

# Common English insults that seed the lexicon when labels are scarce. The rest of the lexicon is learned.
INSULTS = frozenset(
    """asshole bastard bitch clown creep disgusting dumb fool freak garbage idiot idiots imbecile jerk loser
    losers moron morons pathetic scum stupid trash ugly useless worthless""".split()
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros".split()
)
# Maps leetspeak digits and symbols to letters. Separators between single letters are dropped.
LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi", "*._-")

OBFUSCATION_PATTERN = re.compile(
    r"[013457@$!*](?<=[a-z].)[013457@$!*]?(?=[a-z])|[._-](?<=\b[a-z].)(?=[a-z]\b)"
)
REPEATED_LETTER_PATTERN = re.compile(r"([a-z])\1\1+")
WORD_PATTERN = re.compile(r"\w+")
STEM_LENGTHS = (4, 5, 6, 7)
STRONG_TERM_THRESHOLD = 0.5
PROXIMITY_DECAY_CHARS = 30

FEATURE_NAMES = (
    "words",
    "insults",
    "insult_density",
    "strong_terms",
    "strong_density",
    "weighted_density",
    "top_weight",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)


def normalize_words(text: str) -> tuple[list[str], int]:
    """Return the lowercased, deobfuscated words and the number of obfuscations, as in ``1d10t`` or ``i.d.i.o.t``."""
    deobfuscated, n_substitutions = OBFUSCATION_PATTERN.subn(
        lambda match: match[0].translate(LEETSPEAK_TRANSLATION), text.lower()
    )
    normalized, n_repeats = REPEATED_LETTER_PATTERN.subn(r"\1", deobfuscated)
    return WORD_PATTERN.findall(normalized), n_substitutions + n_repeats


class Lexicon:
    """A matcher for weighted terms. A term is either a whole word followed by a space or a stem matched as a prefix."""

    def __init__(self, weights: Mapping[str, float]):
        self._automaton = ahocorasick.Automaton()
        for term in {*weights, *(f"{word} " for word in INSULTS | SECOND_PERSON_WORDS)}:
            word = term[:-1] if term.endswith(" ") else None
            weight = max(
                weights.get(term, 0.0), STRONG_TERM_THRESHOLD * (word in INSULTS)
            )
            self._automaton.add_word(
                f" {term}",
                (len(term), weight, word in INSULTS, word in SECOND_PERSON_WORDS),
            )
        self._automaton.make_automaton()

    def features(self, text: str) -> list[float]:
        """Return feature values in ``FEATURE_NAMES`` order. A word matching several terms gets the highest weight."""
        words, n_obfuscations = normalize_words(text)
        weight_by_offset = {}
        pronoun_offsets = []
        n_insults = 0
        for end, (length, weight, is_insult, is_pronoun) in self._automaton.iter(
            f" {' '.join(words)} "
        ):
            weight_by_offset[end - length] = max(
                weight, weight_by_offset.get(end - length, 0.0)
            )
            n_insults += is_insult
            if is_pronoun:
                pronoun_offsets.append(end - length)
        n_strong_terms = sum(
            weight >= STRONG_TERM_THRESHOLD for weight in weight_by_offset.values()
        )
        n_words = max(len(words), 1)
        n_chars = max(len(text), 1)
        return [
            len(words),
            n_insults,
            n_insults / n_words,
            n_strong_terms,
            n_strong_terms / n_words,
            sum(weight**2 for weight in weight_by_offset.values()) / n_words,
            max(weight_by_offset.values(), default=0.0),
            len(pronoun_offsets) / n_words,
            max(
                (
                    weight * _proximity_score(offset, pronoun_offsets)
                    for offset, weight in weight_by_offset.items()
                    if weight
                ),
                default=0.0,
            ),
            sum(map(str.isupper, text.split())) / n_words,
            text.count("!") / n_words,
            sum(map(text.count, ".,;:!?")) / n_chars,
            n_obfuscations / n_words,
        ]


def _proximity_score(offset: int, sorted_offsets: list[int]) -> float:
    index = bisect_left(sorted_offsets, offset)
    return max(
        (
            exp(-abs(other - offset) / PROXIMITY_DECAY_CHARS)
            for other in sorted_offsets[max(index - 1, 0) : index + 1]
        ),
        default=0.0,
    )
