"""Batched byte-level byte-pair encoding (BPE) using an inverted index of symbol pairs.

Each task concatenates the distinct words of its texts and indexes the positions of every pair of
adjacent symbols. It then processes the pairs in ascending rank, merges all occurrences in one
vectorized operation, and indexes the newly adjacent pairs by their own ranks. Python-level work
therefore scales with the number of merge rules applied, not the number of words.
"""

import hashlib
import heapq
import json
import os
from collections import defaultdict
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ratewright.llm.arrays import offsets, run_start_mask

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Byte-level pre-tokenizer pattern that splits text into words. Merges never cross word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SENTINEL = -1


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer. ``version`` changes whenever the vocabulary file changes."""

    version: str
    tokens: pa.BinaryArray
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    merged_ids: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file, by default from the ``TOKENIZER_DIR`` directory.

        Truncation and padding settings are ignored. Raises ``ValueError`` for anything other than
        plain byte-level BPE.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
        content = path.read_bytes()
        spec = json.loads(content)
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        vocab = spec["model"]["vocab"]
        alphabet = _byte_level_alphabet()
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        tokens = {
            vocab[token]: token.translate(byte_decoder).encode("latin-1")
            for token in vocab
        }
        tokens |= {token_id: token.encode() for token, token_id in special_ids.items()}

        rules = spec["model"]["merges"]
        merges = [rule.split(" ") if isinstance(rule, str) else rule for rule in rules]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        order = np.argsort(pairs)
        return cls(
            version=f"{path.stem}@{hashlib.sha256(content).hexdigest()[:8]}",
            tokens=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
            ),
            special_ids=special_ids,
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            sorted_pairs=np.append(pairs[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, _SENTINEL).astype(np.int32),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Nulls yield empty lists, and special tokens map to their ids."""
        word_to_id = defaultdict(
            count(len(self.special_ids)).__next__, zip(self.special_ids, count())
        )
        word_ids_per_text = [
            np.fromiter(map(word_to_id.__getitem__, self._words(text or "")), np.int32)
            for text in texts.to_pylist()
        ]
        words = pa.array(list(word_to_id)[len(self.special_ids) :], pa.string())
        word_to_id.clear()
        word_tokens = _LinkedWords(words, self).merged()
        special_tokens = pa.array(
            [[token_id] for token_id in self.special_ids.values()], word_tokens.type
        )
        tokens_by_word_id = pa.concat_arrays([special_tokens, word_tokens])
        encoded_words = tokens_by_word_id.take(
            np.concatenate([np.zeros(0, np.int32), *word_ids_per_text])
        )
        bounds = encoded_words.offsets.take(
            offsets([len(word_ids) for word_ids in word_ids_per_text])
        )
        return pa.ListArray.from_arrays(bounds, encoded_words.values)

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode token id lists to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = token_ids.flatten().fill_null(_SENTINEL).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        bounds = offsets(token_ids.value_lengths().fill_null(0).to_numpy()).astype(
            np.int32
        )
        tokens = pa.ListArray.from_arrays(
            bounds, self.tokens.take(valid_ids).fill_null(b"")
        )
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair has no merge rule."""
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        indices = self.sorted_pairs.searchsorted(pairs)
        indices[self.sorted_pairs[indices] != pairs] = _SENTINEL
        return self.pair_ranks[indices]

    def _words(self, text: str) -> list[str]:
        if not any(token in text for token in self.special_ids):
            return regex.findall(WORD_PATTERN, text)
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        words = []
        for part in regex.split(
            f"({'|'.join(map(regex.escape, longest_first))})", text
        ):
            words += (
                [part]
                if part in self.special_ids
                else regex.findall(WORD_PATTERN, part)
            )
        return words


class _PairIndex:
    """Inverted index from merge rank to the positions of that pair. Entries may be stale."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._active)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        entries = (ranks.astype(np.int64) << 32 | positions)[ranks != _SENTINEL]
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = run_start_mask(ranks).nonzero()[0]
        bounds = [*starts.tolist(), len(ranks)]
        for rank, start, stop in zip(ranks[starts].tolist(), bounds, bounds[1:]):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:stop])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._active)
        return rank, np.concatenate(self._positions.pop(rank), dtype=np.intp)


class _LinkedWords:
    """Words as doubly linked lists of symbols. Position -1 is a sentinel for word boundaries."""

    _POSITIONS_AT_ONCE = 1 << 19

    def __init__(self, words: pa.StringArray, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.bounds = offsets(pc.binary_length(words).to_numpy())
        num_bytes = int(self.bounds[-1])
        data = np.frombuffer(words.buffers()[2], np.uint8, num_bytes)
        self.symbols = np.append(tokenizer.byte_ids[data], np.int32(_SENTINEL))
        self.before = np.arange(-1, num_bytes, dtype=np.int32)
        self.after = self.before + 2
        self.before[self.bounds], self.after[self.bounds - 1] = _SENTINEL, _SENTINEL
        self.rank_at = np.full(num_bytes + 1, _SENTINEL, np.int32)
        self.index = _PairIndex()
        for start in range(0, num_bytes, self._POSITIONS_AT_ONCE):
            self._file_pairs(
                np.arange(start, min(start + self._POSITIONS_AT_ONCE, num_bytes))
            )

    def merged(self) -> pa.ListArray:
        """Apply all merge rules and return the token ids of each word."""
        while self.index:
            rank, positions = self.index.pop_lowest()
            positions = positions[self.rank_at[positions] == rank]
            if len(positions):
                self._merge(rank, self._without_overlaps(positions))
        token_positions = np.flatnonzero(self.symbols != _SENTINEL)
        bounds = token_positions.searchsorted(self.bounds).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, self.symbols[token_positions])

    def _file_pairs(self, positions: np.ndarray) -> None:
        ranks = self.tokenizer.ranks(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        self.rank_at[positions] = ranks
        self.index.add(positions, ranks)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in a run of one symbol, keeping every other pair from the left."""
        if self.symbols[positions[0]] != self.symbols[self.after[positions[0]]]:
            return positions
        positions, indices = np.sort(positions), np.arange(len(positions))
        is_run_start = self.before[positions] != np.roll(positions, 1)
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _merge(self, rank: int, left_positions: np.ndarray) -> None:
        right_positions = self.after[left_positions].astype(np.intp)
        self.symbols[left_positions] = self.tokenizer.merged_ids[rank]
        self.symbols[right_positions] = self.rank_at[right_positions] = _SENTINEL
        self.after[left_positions] = next_positions = self.after[right_positions]
        self.before[next_positions] = left_positions
        prev_positions = self.before[left_positions]
        prev_positions = prev_positions[
            (prev_positions != _SENTINEL) & (self.rank_at[prev_positions] != rank)
        ]
        self._file_pairs(np.concatenate([prev_positions, left_positions]))


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else assigned from U+0100 up."""
    fallback_code_points = count(256)
    is_visible = [
        chr(byte).isprintable() and not chr(byte).isspace() for byte in range(256)
    ]
    return [
        chr(byte if is_visible[byte] else next(fallback_code_points))
        for byte in range(256)
    ]


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(name) for name in unsupported_model_options)
        and not any(
            token.get(name)
            for token in spec["added_tokens"]
            for name in unsupported_token_options
        )
    )
