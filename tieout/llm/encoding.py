"""Text to token ids with a ``tokenizers`` file, inside a task."""

import struct
from collections.abc import Iterator, Sequence
from string import ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BYTES_PER_BATCH = 6_000_000
MAX_CACHED_WORDS = 600_000
MAX_CACHED_CHARS = 48
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
# A tokenizer that looks across white space or punctuation gives itself away on this text.
PROBE_TEXT = " It's  a\tProbe,\n\nΟΔΟΣ 12 3\x0b́x\x0c?! \r\n's 東京 . Ça, größer!) camelCase dogs' end.\n"


class Encoder:
    """Encodes texts, without special tokens, as little-endian ids of ``id_bytes`` each."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_format = (
            "H" if max(self._tokenizer.get_vocab().values()) < 2**16 else "I"
        )
        self.id_bytes = len(self.pack([0]))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        return (self._whole(text.as_py()) for text in texts)

    def pack(self, ids: Sequence[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._id_format}", *ids)

    def _whole(self, text: str) -> bytes:
        return self.pack(self._tokenizer.encode(text, add_special_tokens=False).ids)


class WordEncoder(Encoder):
    """Gives the same ids several times faster, for a tokenizer that drops white space and splits off punctuation.

    A text's ids are then those of its words in a row, so each different word of a batch is encoded once,
    and a bounded cache outlives the batch. Most words are *plain*: Latin letters and closing punctuation.
    The tokenizer is asked once how it spells each such letter, after which they go straight to its model.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._model = self._tokenizer.model
        self._cache: dict[str, bytes] = {}
        spelt = {letter: "".join(self._pieces(letter)) for letter in LATIN_LETTERS}
        self._spellings = str.maketrans(spelt)
        self._letters = {
            it
            for it in spelt
            if self._pieces(f"a{it}a") == [spelt["a"] + spelt[it] + spelt["a"]]
        }
        self._ignores_case = all(
            spelt[letter] == spelt[letter.lower()] for letter in ascii_uppercase
        )
        probe = " ".join(
            [
                PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        if list(self.encode(pa.array([probe]))) != [self._whole(probe)]:
            raise ValueError("this tokenizer does not encode word by word")

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        portions = pc.binary_length(texts).to_numpy().cumsum() // BYTES_PER_BATCH
        for _, first, count in zip(
            *np.unique(portions, return_index=True, return_counts=True)
        ):
            split = pc.ascii_split_whitespace(texts.slice(first, count))
            words = split.flatten().dictionary_encode()
            by_text = pa.ListArray.from_arrays(
                split.offsets, self._of_words(words.dictionary).take(words.indices)
            )
            yield from pc.binary_join(by_text, b"").to_pylist()

    def _of_words(self, words: pa.Array) -> pa.Array:
        letters = "".join(sorted(self._letters))
        is_plain = pc.match_substring_regex(words, f"^[{letters}]+[[:punct:]]*$")
        stems = pc.ascii_rtrim(
            pc.ascii_lower(words) if self._ignores_case else words, punctuation
        )
        parts = pc.if_else(is_plain, stems, words), pc.if_else(
            is_plain, pc.utf8_ltrim(words, letters), ""
        )
        return pc.binary_join_element_wise(*map(self._of_parts, parts), b"")

    def _of_parts(self, parts: pa.Array) -> pa.Array:
        distinct = parts.dictionary_encode()
        cached = self._cache.get
        ids = [
            cached(part) or self._learn(part)
            for part in distinct.dictionary.to_numpy(zero_copy_only=False)
        ]
        return pa.array(ids, pa.binary()).take(distinct.indices)

    def _learn(self, part: str) -> bytes:
        if part and self._letters.issuperset(part):
            ids = self.pack(
                [
                    token.id
                    for token in self._model.tokenize(part.translate(self._spellings))
                ]
            )
        else:
            ids = self._whole(part)
        if len(self._cache) < MAX_CACHED_WORDS and len(part) <= MAX_CACHED_CHARS:
            self._cache[part] = ids
        return ids

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer would hand to its model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        normal = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normal]
            if splitter is None
            else [piece for piece, _ in splitter.pre_tokenize_str(normal)]
        )
