"""Shingling and MinHash signatures, computed from a single hash per shingle.

One-permutation hashing (Li, Owen and Zhang, 2012) splits the hash range into bins and keeps each
bin's minimum. Optimal densification (Shrivastava, 2017) fills an empty bin from the first non-empty
bin in its own random probe order. Two sets then collide in a bin with probability equal to their
Jaccard similarity.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from ratewright.llm.arrays import (
    HASH_MULTIPLIER,
    item_lengths,
    mix64,
    offsets,
    concat_ranges,
    run_start_mask,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


class Shingles(NamedTuple):
    """The concatenated 64-bit shingle ``hashes`` of a batch of texts, with ``counts`` per text."""

    hashes: np.ndarray
    counts: np.ndarray

    def parts(self) -> list[np.ndarray]:
        """Split the hashes into one array per text."""
        return [
            self.hashes[start:end]
            for start, end in pairwise(offsets(self.counts).tolist())
        ]

    def distinct(self) -> "Shingles":
        """Deduplicate each text's hashes. Sorts the original hashes in place as a side effect."""
        for text_hashes in self.parts():
            text_hashes.sort()
        bounds = offsets(self.counts)
        is_first = run_start_mask(self.hashes)
        is_first[bounds[:-1][self.counts > 0]] = True
        unique_indices = np.flatnonzero(is_first)
        return Shingles(
            self.hashes[unique_indices], np.diff(unique_indices.searchsorted(bounds))
        )


Shingler = Callable[[list[bytes]], Shingles]


def word_shingles(texts: list[bytes], width: int) -> Shingles:
    """Hash the distinct ``width``-word n-grams, splitting on ASCII whitespace and ignoring ASCII case."""
    tokenized = [text.lower().split() for text in texts]
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(tokenized)), np.uint64
    )
    counts = item_lengths(tokenized)
    padded = np.zeros(len(word_hashes) + len(texts) * width, np.uint64)
    padded[concat_ranges(offsets(counts + width)[:-1], counts)] = word_hashes
    return _hash_ngrams(padded, counts, width).distinct()


def character_shingles(texts: list[bytes], width: int) -> Shingles:
    """Hash all ``width``-character n-grams, ignoring case and leading or trailing whitespace."""
    normalized = [text.decode(errors="replace").strip().lower() for text in texts]
    joined = ("\0" * width).join([*normalized, ""])
    padded = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return _hash_ngrams(padded, item_lengths(normalized), width)


def _hash_ngrams(padded: np.ndarray, counts: np.ndarray, width: int) -> Shingles:
    """Hash the n-grams of concatenated texts of ``counts`` symbols, each padded with ``width`` zeros.

    A text shorter than ``width`` yields one n-gram, and an empty text yields none.
    """
    hashes = padded[:-width] * HASH_MULTIPLIER
    for shift in range(1, width):
        hashes += padded[shift : shift - width]
        hashes *= HASH_MULTIPLIER
    hashes ^= hashes >> 32
    hashes *= HASH_MULTIPLIER
    ngram_counts = np.maximum(counts - width + 1, counts > 0)
    run_lengths = np.column_stack([ngram_counts, counts + width - ngram_counts]).ravel()
    is_ngram_start = np.repeat(np.tile([True, False], len(counts)), run_lengths)
    return Shingles(hashes[is_ngram_start[:-width]], ngram_counts)


@dataclass(frozen=True)
class LshBanding:
    """LSH over signatures of ``bands`` times ``rows`` bins. Texts that match in a band are candidates."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: Shingles) -> np.ndarray:
        """Compute a 64-bit bucket key for each text and band."""
        bins = self.signatures(shingles).reshape(-1, self.rows, self.bands)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = keys * HASH_MULTIPLIER + bins[:, row]
        return mix64(keys)

    def signatures(self, shingles: Shingles) -> np.ndarray:
        """Compute one signature row per text. Only texts without shingles have empty bins."""
        n_bins = self.bands * self.rows
        n_texts = len(shingles.counts)
        flat_indices = ((shingles.hashes >> 32) * n_bins >> 32).view(np.int64)
        flat_indices += np.repeat(np.arange(n_texts) * n_bins, shingles.counts)
        min_hashes = np.full(n_texts * n_bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(min_hashes, flat_indices, shingles.hashes)

        densified = min_hashes.copy()
        empty_indices = np.flatnonzero(
            (min_hashes == _EMPTY_BIN) & np.repeat(shingles.counts > 0, n_bins)
        )
        bins = empty_indices % n_bins
        for probe_offsets in self._steps_to_donors:
            if not len(empty_indices):
                break
            densified[empty_indices] = probed_hashes = min_hashes[
                empty_indices + probe_offsets[bins]
            ]
            unfilled = np.flatnonzero(probed_hashes == _EMPTY_BIN)
            empty_indices = empty_indices[unfilled]
            bins = bins[unfilled]
        return densified.reshape(n_texts, n_bins)

    @cached_property
    def _steps_to_donors(self) -> np.ndarray:
        """Densification probe offsets, indexed by attempt and bin. Each bin probes every bin once."""
        n_bins = self.bands * self.rows
        random_keys = mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)).reshape(
            n_bins, n_bins
        )
        return np.argsort(random_keys, axis=0) - np.arange(n_bins)
