"""Byte-level BPE vocabularies and trie-based word encoding.

Any prefix of a BPE token sequence is itself the encoding of the bytes it covers. An encoding is
therefore determined by its last token: the unique token that matches a suffix of the input and that
BPE would not merge with the last token of the preceding bytes (van Antwerpen and Neubeck, 2024). A
depth-first traversal propagates these last tokens down the trie, so each prefix is encoded once
regardless of how many words share it.
"""

import json
from collections.abc import Callable, Hashable
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm import text

_NO_TOKEN = -1
_MAX_CACHE_ENTRIES = 500_000


class Trie:
    """A trie of distinct, non-empty words, stored as node arrays in depth-first order.

    `labels` holds the byte on each node's incoming edge, `depths` each node's depth, and `ends`
    each word's terminal node. Words are inserted in sorted order, so each adds one node per byte
    after its longest common prefix with the previous word.
    """

    def __init__(self, words: pa.Array):
        order = pc.sort_indices(words).to_numpy()
        data, offsets = text.flatten_to_bytes(words.take(order))
        word_ids = text.offsets_to_segment_ids(offsets)
        positions = np.arange(len(data))
        depths = positions - offsets[word_ids] + 1
        previous_length = np.diff(offsets, prepend=0)[word_ids]
        is_mismatch = (depths > previous_length) | (
            data != data[positions - previous_length]
        )
        mismatch_cumsum = text.lengths_to_offsets(is_mismatch)
        is_new_node = mismatch_cumsum[1:] > mismatch_cumsum[offsets[word_ids]]
        self.labels = data[is_new_node]
        self.depths = depths[is_new_node]
        self.ends = np.empty(len(words), np.int64)
        self.ends[order] = text.lengths_to_offsets(is_new_node)[offsets[1:]] - 1


class Vocabulary:
    """The tokens and merges of a byte-level BPE model, parsed from `tokenizers` JSON."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        ids = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        added_tokens = config["added_tokens"]
        self.specials = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        self._ids = {bytes([byte]): ids[char] for char, byte in byte_decoder.items()}
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token, pair = ids[left + right], (ids[left], ids[right])
            if token in self._origins:
                raise ValueError(
                    f"the token {left + right!r} is made by more than one merge"
                )
            if self._stay_apart(*pair):
                self._ids[bytes(map(byte_decoder.get, left + right))] = token
            self._ranks[pair], self._origins[token] = rank, (rank, *pair)

        id_to_bytes = {token: special for special, token in self.specials.items()}
        for name, token in ids.items():
            if token not in id_to_bytes:
                id_to_bytes[token] = bytes(map(byte_decoder.get, name))
        # The last entry is an empty placeholder for unknown token IDs.
        self.spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)]
        )
        self._stems = {
            piece[:end] for piece in self._ids for end in range(1, len(piece) + 1)
        }
        self._steps = _BoundedCache(self._step)
        self._fitting = _BoundedCache(
            lambda key: self._stay_apart(key >> 32, key & 0xFFFFFFFF)
        )

    @staticmethod
    @lru_cache(maxsize=1)
    def of(tokenizer_json: str) -> "Vocabulary":
        """Parse tokenizer JSON, caching the most recent result per process."""
        return Vocabulary(tokenizer_json)

    def encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode distinct pre-tokens, mapping exact matches of special tokens to their IDs."""
        trie = Trie(words)
        last_tokens, backpointers, counts = self._walk(trie)
        for special, token in self.specials.items():
            if (
                word_id := pc.index(words, pa.scalar(special, words.type)).as_py()
            ) >= 0:
                last_tokens[trie.ends[word_id]], counts[trie.ends[word_id]] = token, 1

        offsets = text.lengths_to_offsets(counts[trie.ends])
        tokens = np.empty(offsets[-1], np.int32)
        nodes, starts = trie.ends, offsets[:-1]
        while len(nodes):
            tokens[starts + counts[nodes] - 1] = last_tokens[nodes]
            has_more = counts[nodes] > 1
            nodes = backpointers[nodes[has_more]]
            starts = starts[has_more]
        return pa.LargeListArray.from_arrays(offsets, tokens)

    def _walk(self, trie: Trie) -> np.ndarray:
        """Return each node's last token, backpointer to that token's start, and token count."""
        transitions = self._steps
        is_compatible = self._fitting
        height = int(trie.depths.max(initial=0)) + 1
        # State of each node on the current path from the root, indexed by depth.
        states, last_tokens, nodes, counts = (
            [fill] * height for fill in (b"", _NO_TOKEN, -1, 0)
        )
        results: list[int] = []
        for node, (depth, byte) in enumerate(
            zip(trie.depths.tolist(), trie.labels.tolist())
        ):
            states[depth], candidates = transitions[states[depth - 1], byte]
            for token, length in candidates:
                start = depth - length
                if not start or is_compatible[last_tokens[start] << 32 | token]:
                    break
            last_tokens[depth], nodes[depth] = token, node
            count = counts[depth] = counts[start] + 1
            results += token, nodes[start], count
        return np.array(results, np.int64).reshape(-1, 3).T

    def _step(
        self, transition: tuple[bytes, int]
    ) -> tuple[bytes, tuple[tuple[int, int], ...]]:
        """Return the next state (longest suffix that prefixes a token) and tokens ending there."""
        state = transition[0] + bytes(transition[1:])
        while state not in self._stems:
            state = state[1:]
        suffixes = (state[start:] for start in range(len(state)))
        return state, tuple((self._ids[s], len(s)) for s in suffixes if s in self._ids)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE forms both tokens before applying any merge across their boundary.

        Merges are undone in reverse rank order. On equal ranks, BPE applies the leftmost first.
        """
        rank_limit = inf
        no_merge = (-1, _NO_TOKEN, _NO_TOKEN)
        while self._ranks.get((left, right), inf) >= rank_limit:
            left_rank, _, left_inner = self._origins.get(left, no_merge)
            right_rank, right_inner, _ = self._origins.get(right, no_merge)
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False


class _BoundedCache(dict):
    """A memoization cache that is cleared whenever it reaches its size limit."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


def _build_byte_decoder() -> dict[str, int]:
    """Map token characters to bytes: printable Latin-1 is unchanged, the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != text.SPACE
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, without a normalizer or prefixes"
        )
