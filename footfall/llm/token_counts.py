"""Incremental token counting that avoids re-encoding a whole document after an edit.

A document is split into segments of a few dozen pre-tokens. A segment tree stores their character
and token counts in its leaves and subtree sums in its internal nodes. The tree is an ordinary
column, so it can be persisted with the text and reused for any number of later edits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import text
from footfall.llm.bpe import TRIE_TEXT_BYTES, Encoding, read_tokenizer
from footfall.llm.rows import sanitize_text
from footfall.llm.tasks import with_computed_columns
from footfall.llm.vocabulary import Vocabulary

SEGMENT_PRETOKENS = 32

_CHARS, _TOKENS = 0, 1
_CONTRACTION_CONTEXT = 4
_COUNTED_SCHEMA = "n_tokens bigint, count_tree binary"
_EDITED_SCHEMA = f"text string, n_chars_encoded bigint, {_COUNTED_SCHEMA}"


class CountTree:
    """Segment tree of `(characters, tokens)` in heap layout: root at 1, leaves in the last half."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes

    @classmethod
    def over(cls, segments: np.ndarray) -> "CountTree":
        """Build a tree from segment counts, padded with empty leaves to a power of two."""
        n_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * n_leaves, 2), "<i4"))
        tree.replace(0, n_leaves, segments)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountTree":
        """Deserialize a tree written by `to_bytes`."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        """Serialize the nodes as little-endian 32-bit integers."""
        return self._nodes.tobytes()

    @property
    def characters(self) -> int:
        """The length of the document, in code points."""
        return int(self._nodes[1, _CHARS])

    @property
    def tokens(self) -> int:
        """The token count of the document."""
        return int(self._nodes[1, _TOKENS])

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return `(index, start, end)` of the leaf at or nearest to a character position."""
        position = min(position, self.characters - 1)
        n_leaves = len(self._nodes) // 2
        node = 1
        start = 0
        while node < n_leaves:
            node *= 2
            if position >= (middle := start + int(self._nodes[node, _CHARS])):
                node, start = node + 1, middle
        return node - n_leaves, start, start + int(self._nodes[node, _CHARS])

    def replace(self, first: int, stop: int, segments: np.ndarray) -> None:
        """Replace the leaves in `[first, stop)` with `segments` and update their ancestors.

        If the segments do not fit, later leaves are shifted and the tree is rebuilt. Earlier
        leaves keep their indices in either case.
        """
        nodes = self._nodes
        n_leaves = len(self._nodes) // 2
        low, high = n_leaves + first, n_leaves + stop
        if len(segments) > stop - first:
            tail = nodes[high:][nodes[high:, _CHARS] > 0]
            self._nodes = self.over(
                np.concatenate([nodes[n_leaves:low], segments, tail])
            )._nodes
            return
        nodes[low:high] = 0
        nodes[low : low + len(segments)] = segments
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )


class _EditRegion(NamedTuple):
    """A range of leaves affected by edits, and the span of edited text that replaces them."""

    first: int
    stop: int
    start: int
    end: int


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    segment_pretokens: int = SEGMENT_PRETOKENS,
) -> DataFrame:
    """Add `n_tokens` (the `bpe.encode` token count of the full `text`) and `count_tree`.

    Null or empty text has 0 tokens. Every row is counted, including duplicates. Existing columns
    with these names are replaced; all others are preserved.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def kernel(texts: pa.Array) -> dict:
        return count_batch(Vocabulary.of(tokenizer_json), texts, segment_pretokens)

    return with_computed_columns(
        docs, kernel, [sanitize_text()], _COUNTED_SCHEMA, TRIE_TEXT_BYTES
    )


def apply_edits(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    segment_pretokens: int = SEGMENT_PRETOKENS,
) -> DataFrame:
    """Apply the `edits` column to `count_tokens` output, updating `text`, `n_tokens` and the tree.

    Each edit is `(start, end, replacement)`, a half-open range of code points in the original text.
    Edits are applied in order of start, end and list position; each is clamped to the text bounds
    and trimmed so it does not overlap earlier edits. A null replacement deletes the range, an edit
    with a null bound is ignored, and null text is treated as empty. `n_chars_encoded` is the number
    of characters re-encoded: the affected segments plus a few characters of context. The tree is
    rebuilt if it is null or does not match the text length.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def kernel(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> dict:
        return edit_batch(
            Vocabulary.of(tokenizer_json), texts, trees, edits, segment_pretokens
        )

    inputs = [sanitize_text(), F.col("count_tree"), F.col("edits")]
    return with_computed_columns(docs, kernel, inputs, _EDITED_SCHEMA, TRIE_TEXT_BYTES)


def count_and_apply_edits(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    segment_pretokens: int = SEGMENT_PRETOKENS,
) -> DataFrame:
    """Combine `count_tokens` and `apply_edits` in a single UDF, also adding `n_tokens_before`."""
    tokenizer_json = read_tokenizer(tokenizer_path)

    def kernel(texts: pa.Array, edits: pa.Array) -> dict:
        vocabulary = Vocabulary.of(tokenizer_json)
        before = count_batch(vocabulary, texts, segment_pretokens)
        after = edit_batch(
            vocabulary, texts, before["count_tree"], edits, segment_pretokens
        )
        return after | {"n_tokens_before": before["n_tokens"]}

    schema = f"{_EDITED_SCHEMA}, n_tokens_before bigint"
    return with_computed_columns(
        docs, kernel, [sanitize_text(), F.col("edits")], schema, TRIE_TEXT_BYTES
    )


def count_batch(vocabulary: Vocabulary, texts: pa.Array, segment_size: int) -> dict:
    """Compute the `count_tokens` output columns for one batch."""
    return _trees_to_columns(
        [
            CountTree.over(counts)
            for counts in _segments(vocabulary, texts, segment_size)
        ]
    )


def edit_batch(
    vocabulary: Vocabulary,
    texts: pa.Array,
    raw_trees: pa.Array,
    edits: pa.Array,
    segment_size: int,
) -> dict:
    """Compute the `apply_edits` output columns for one batch, using one trie for all regions."""
    # A pre-token boundary depends on at most this many surrounding characters.
    context_chars = max(map(len, vocabulary.specials), default=0) + _CONTRACTION_CONTEXT
    trees, edited_texts, dirty_regions = [], [], []
    for row, (old_text, raw_tree, row_edits) in enumerate(
        zip(texts.to_pylist(), raw_trees.to_pylist(), edits.to_pylist())
    ):
        tree = CountTree.from_bytes(raw_tree) if raw_tree else None
        if tree is None or tree.characters != len(old_text):
            tree = CountTree.over(np.array([[len(old_text), 0]]))
            row_edits = [{"start": 0, "end": 0, "replacement": ""}, *(row_edits or ())]
        new_text, regions = _apply_text_edits(
            old_text, tree, row_edits or [], context_chars
        )
        trees.append(tree)
        edited_texts.append(new_text)
        dirty_regions += [(row, region) for region in regions]

    region_texts = pa.array(
        [edited_texts[row][r.start : r.end] for row, r in dirty_regions], pa.string()
    )
    updates = list(
        zip(dirty_regions, _segments(vocabulary, region_texts, segment_size))
    )
    n_chars_encoded = np.zeros(len(texts), np.int64)
    for (row, region), segments in reversed(updates):
        trees[row].replace(region.first, region.stop, segments)
        n_chars_encoded[row] += region.end - region.start
    columns = {
        "text": pa.array(edited_texts, pa.string()),
        "n_chars_encoded": n_chars_encoded,
    }
    return columns | _trees_to_columns(trees)


def _apply_text_edits(
    old_text: str, tree: CountTree, edits: list[dict | None], context_chars: int
) -> tuple[str, list[_EditRegion]]:
    parts: list[str] = []
    regions: list[_EditRegion] = []
    cursor = length_delta = 0
    for start, end, replacement in _normalize_edits(edits, len(old_text)):
        first_leaf, region_start, _ = tree.locate(start - context_chars)
        last_leaf, _, region_end = tree.locate(end + context_chars)
        region_start += length_delta
        if regions and first_leaf < regions[-1].stop:
            first_leaf, _, region_start, _ = regions.pop()
        parts += old_text[cursor:start], replacement
        cursor = end
        length_delta = length_delta + len(replacement) - (end - start)
        regions.append(
            _EditRegion(
                first_leaf, last_leaf + 1, region_start, region_end + length_delta
            )
        )
    return "".join([*parts, old_text[cursor:]]), regions


def _normalize_edits(
    edits: list[dict | None], length: int
) -> Iterator[tuple[int, int, str]]:
    valid_edits = [
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    ]
    end = 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), length)
        end = min(max(edit["end"], start), length)
        yield start, end, edit["replacement"] or ""


def _segments(
    vocabulary: Vocabulary, texts: pa.Array, segment_size: int
) -> list[np.ndarray]:
    """Split each text into segments and return their `(characters, tokens)` counts.

    Only a text's last segment may end in whitespace, since its tokenization depends on what follows.
    """
    encoding = Encoding(vocabulary, texts)
    pretoken_ends = encoding.cuts[1:]
    stable_ends = pretoken_ends[~encoding.blank[pretoken_ends - 1]]
    first_indices = np.searchsorted(stable_ends, encoding.offsets, side="right")
    positions = np.arange(len(stable_ends)) - np.repeat(
        first_indices[:-1], np.diff(first_indices)
    )
    bounds = np.union1d(
        stable_ends[positions % segment_size == segment_size - 1], encoding.offsets
    )
    n_chars = np.diff(bounds) - text.count_true_per_segment(
        text.is_continuation(encoding.data), bounds
    )
    segments = np.column_stack([n_chars, np.diff(encoding.tokens_before(bounds))])
    return np.split(segments, np.searchsorted(bounds, encoding.offsets[1:]))[:-1]


def _trees_to_columns(trees: list[CountTree]) -> dict:
    return {
        "n_tokens": pa.array([tree.tokens for tree in trees], pa.int64()),
        "count_tree": pa.array([tree.to_bytes() for tree in trees], pa.binary()),
    }
