"""A task-local SimHash index of passages, probed with every passage-sized sliding window of a text.

A window's fingerprint is the bitwise majority vote of its bigram hashes. Prefix sums over the hash bits
give the bit counts for all windows of one size in a single subtraction.

Fingerprints are split into four 16-bit blocks, and each passage is indexed under every block value
within that block's share of the Hamming radius (:func:`tieout.llm.hamming.split_into_segments`).
Four lookups per window therefore find every passage fingerprint within the radius.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np

from tieout.llm.hamming import FINGERPRINT_BITS, split_into_segments

NUM_BLOCKS = 4
VALUES_PER_BLOCK = 2 ** (FINGERPRINT_BITS // NUM_BLOCKS)
# Each bit count must fit in one byte.
MAX_WINDOW_SIZE = 255
WINDOW_BATCH_SIZE = 2**14
SIZE_BITS = 4
# The shifts and multipliers of the SplitMix64 finaliser.
HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def bigram_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each pair of adjacent words."""
    word_hashes = np.fromiter(map(crc32, words), np.int64, len(words)).view(np.uint64)
    hashes = word_hashes[:-1] << 32 | word_hashes[1:]
    for shift, multiplier in HASH_MIX_STEPS:
        hashes = (hashes ^ hashes >> shift) * multiplier
    return hashes


def window_size(n_bigrams: int) -> int:
    """Round a passage's bigram count down by less than a ninth, so passages of similar length share a window size."""
    dropped_bits = max(0, n_bigrams.bit_length() - SIZE_BITS)
    return n_bigrams >> dropped_bits << dropped_bits


def cumulative_bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Return prefix sums of the hash bits, as eight one-byte counters per uint64. Carries cancel on subtraction."""
    bits = np.unpackbits(
        np.append(np.uint64(0), hashes).view(np.uint8), bitorder="little"
    )
    return bits.view(np.uint64).reshape(-1, FINGERPRINT_BITS // 8).cumsum(axis=0)


def window_fingerprints(prefix_sums: np.ndarray, size: int) -> np.ndarray:
    counts = (prefix_sums[size:] - prefix_sums[:-size]).view(np.uint8)
    return np.packbits(counts > size // 2, bitorder="little").view(np.uint64)


class _FingerprintTable:
    """A lookup table for passage windows of one size. Each entry has a fingerprint, passage index and offset."""

    def __init__(self, windows: Sequence[tuple[np.uint64, int, int]], radius: int):
        self._radius = radius
        self._fingerprints, self._passages, self._offsets = map(np.array, zip(*windows))
        exact_slots = self._slots(self._fingerprints).reshape(-1, NUM_BLOCKS)
        hamming_balls = [
            np.array(block.ball(), np.intp)
            for block in split_into_segments(radius, NUM_BLOCKS)
        ]
        slots = np.hstack(
            [exact_slots[:, [i]] ^ ball for i, ball in enumerate(hamming_balls)]
        )
        self._filed = (slots.argsort(axis=None) // slots.shape[1]).astype(np.int32)
        slot_sizes = np.bincount(slots.ravel(), minlength=NUM_BLOCKS * VALUES_PER_BLOCK)
        self._is_used = slot_sizes > 0
        self._bounds = np.append(0, slot_sizes.cumsum()).astype(np.int32)

    @staticmethod
    def _slots(fingerprints: np.ndarray) -> np.ndarray:
        slots = fingerprints.view(np.uint16).astype(np.intp)
        for block in range(1, NUM_BLOCKS):
            slots[block::NUM_BLOCKS] += block * VALUES_PER_BLOCK
        return slots

    def probe(self, fingerprints: np.ndarray) -> Iterator[tuple[int, int, int]]:
        slots = self._slots(fingerprints)
        hits = np.flatnonzero(self._is_used.take(slots))
        hit_slots = slots.take(hits)
        slot_ends = self._bounds[1:].take(hit_slots)
        slot_sizes = slot_ends - self._bounds.take(hit_slots)
        entries = self._filed.take(
            np.repeat(slot_ends - slot_sizes.cumsum(), slot_sizes)
            + np.arange(slot_sizes.sum())
        )
        windows = np.repeat(hits // NUM_BLOCKS, slot_sizes)
        distances = np.bitwise_count(
            fingerprints.take(windows) ^ self._fingerprints.take(entries)
        )
        matches = np.flatnonzero(distances <= self._radius)
        return zip(
            windows[matches].tolist(),
            self._passages[entries[matches]].tolist(),
            self._offsets[entries[matches]].tolist(),
        )


class WindowIndex:
    """A SimHash index of passages of 2 to ``MAX_WINDOW_SIZE`` words.

    A passage longer than its window size is indexed by its first and last windows.
    """

    def __init__(self, passages: Sequence[Sequence[bytes]], radius: int):
        windows_by_size = defaultdict(list)
        for passage_index, words in enumerate(passages):
            size = window_size(len(words) - 1)
            fingerprints = window_fingerprints(
                cumulative_bit_counts(bigram_hashes(words)), size
            )
            windows_by_size[size] += [
                (fingerprints[offset], passage_index, offset)
                for offset in {0, len(fingerprints) - 1}
            ]
        self._tables = {
            size: _FingerprintTable(windows, radius)
            for size, windows in windows_by_size.items()
        }

    def candidates(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (first word index, last word index, passage index, passage offset) for each match within the radius."""
        hashes = bigram_hashes(words)
        for start in range(0, len(hashes), WINDOW_BATCH_SIZE):
            prefix_sums = cumulative_bit_counts(
                hashes[start : start + WINDOW_BATCH_SIZE + MAX_WINDOW_SIZE]
            )
            for size, table in self._tables.items():
                fingerprints = window_fingerprints(
                    prefix_sums[: WINDOW_BATCH_SIZE + size], size
                )
                for window_index, passage_index, offset in set(
                    table.probe(fingerprints)
                ):
                    yield start + window_index, start + window_index + size, passage_index, offset
