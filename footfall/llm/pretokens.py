r"""Vectorized byte-level BPE pre-tokenizer for batches of texts.

Isolates special tokens, then splits the remaining text at the same boundaries as this regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from footfall.llm import text

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _BLANK = range(5)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_class_of_code_point = np.full(0x110000, _UNKNOWN, np.uint8)


def find_pretoken_offsets(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Iterable[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return pre-token byte offsets, including the end offset, and a per-byte whitespace mask."""
    classes = _classify_bytes(data)
    is_whitespace = classes == _BLANK
    special_spans = _find_special_token_spans(data, offsets, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; if it is a space, attach it to the word.
    last_ws = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_ws + 1] = data[last_ws] != text.SPACE
    while (is_continuation := text.is_continuation(data[last_ws])).any():
        last_ws -= is_continuation
    is_boundary[last_ws] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(contraction[1:], 1):
            matches = matches[~is_hard_boundary[matches + i]]
            matches = matches[data[matches + i] == byte]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True

    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary), is_whitespace


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Iterable[bytes]
) -> np.ndarray:
    content, spans = data.tobytes(), []
    present_tokens = sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    )
    if present_tokens:
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        for start, end in zip(offsets, offsets[1:]):
            spans += [match.span() for match in pattern.finditer(content, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    classes = _classify_code_points(np.arange(256)).take(data)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_offsets[widths == width]
        code_points = data[starts].astype(np.int64) & (0x7F >> width)
        for i in range(1, width):
            code_points = (code_points << 6) | (data[starts + i] & 0x3F)
        classes[starts[:, None] + np.arange(width)] = _classify_code_points(
            code_points
        )[:, None]
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    for code_point in np.unique(
        code_points[_class_of_code_point[code_points] == _UNKNOWN]
    ):
        _class_of_code_point[code_point] = _classify_character(chr(code_point))
    return _class_of_code_point[code_points]


def _classify_character(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample_char in ((_LETTER, "a"), (_NUMBER, "0"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample_char + character)) == 1:
            return char_class
    return _BLANK
