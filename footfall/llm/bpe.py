"""Byte-level BPE encoding and decoding of whole documents, without a shuffle.

Each task splits a few megabytes of text into pre-tokens, encodes the distinct ones using a trie
(see `vocabulary`), and maps the results back to every occurrence.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import text
from footfall.llm.pretokens import find_pretoken_offsets
from footfall.llm.rows import sanitize_text
from footfall.llm.tasks import with_computed_columns
from footfall.llm.vocabulary import Vocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Just over half an Arrow batch. Larger values improve prefix sharing but use more memory.
TRIE_TEXT_BYTES = 2_200_000


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a tokenizer file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    The file is only required on the machine that builds the query plan.
    """
    file_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_json = file_path.read_text(encoding="utf-8")
    Vocabulary.of(tokenizer_json)
    return tokenizer_json


def encode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode `text` into `token_ids`, matching `tokenizers` without added special tokens.

    Special tokens that appear in the text map to their IDs. Null or empty text yields no IDs. Every
    row is encoded in full, including duplicates. An existing `token_ids` column is replaced and
    other columns are preserved.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def process_batch(texts: pa.Array) -> dict:
        return {"token_ids": encode_batch(Vocabulary.of(tokenizer_json), texts)}

    return with_computed_columns(
        df, process_batch, [sanitize_text()], "token_ids array<int>", TRIE_TEXT_BYTES
    )


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, including special tokens.

    Null arrays are treated as empty, null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def process_batch(token_ids: pa.Array) -> dict:
        return {"decoded": decode_batch(Vocabulary.of(tokenizer_json), token_ids)}

    return with_computed_columns(
        df, process_batch, [F.coalesce("token_ids", F.array())], "decoded string"
    )


def round_trip(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through the Python worker."""
    tokenizer_json = read_tokenizer(tokenizer_path)

    def process_batch(texts: pa.Array) -> dict:
        vocabulary = Vocabulary.of(tokenizer_json)
        token_ids = encode_batch(vocabulary, texts)
        return {"token_ids": token_ids, "decoded": decode_batch(vocabulary, token_ids)}

    schema = "token_ids array<int>, decoded string"
    return with_computed_columns(
        df, process_batch, [sanitize_text()], schema, TRIE_TEXT_BYTES
    )


class Encoding:
    """Pre-token boundaries and token IDs for a batch of texts.

    `data` and `offsets` come from `text.flatten_to_bytes`. `cuts` holds the pre-token byte offsets,
    `blank` marks whitespace bytes, and `tokens` holds one list of token IDs per pre-token.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array):
        self.data, self.offsets = text.flatten_to_bytes(texts)
        self.cuts, self.blank = find_pretoken_offsets(
            self.data, self.offsets, vocabulary.specials
        )
        pretokens = text.to_binary_array(self.data, self.cuts).dictionary_encode()
        self.tokens = vocabulary.encode_words(pretokens.dictionary).take(
            pretokens.indices
        )

    def tokens_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Count the batch's tokens before each byte offset, which must be a pre-token boundary."""
        return self.tokens.offsets.to_numpy()[np.searchsorted(self.cuts, byte_offsets)]


def encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode each text as a list of token IDs."""
    encoding = Encoding(vocabulary, texts)
    token_offsets = pa.array(encoding.tokens_before(encoding.offsets), pa.int32())
    return pa.ListArray.from_arrays(token_offsets, encoding.tokens.values)


def decode_batch(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.Array:
    """Decode each list of token IDs to a string."""
    empty_token_id = len(vocabulary.spellings) - 1
    flat_ids = token_ids.flatten().fill_null(empty_token_id).to_numpy()
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < empty_token_id), flat_ids, empty_token_id
    )
    data, byte_offsets = text.flatten_to_bytes(vocabulary.spellings.take(valid_ids))
    token_offsets = token_ids.offsets.to_numpy()
    text_bytes = text.to_binary_array(
        data, byte_offsets[token_offsets - token_offsets[0]]
    )
    return pa.array(
        [raw.decode(errors="replace") for raw in text_bytes.to_pylist()], pa.string()
    )
