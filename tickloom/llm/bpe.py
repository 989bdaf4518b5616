"""Byte-level BPE encoding and decoding, using a vocabulary in the `tokenizers` JSON format.

Both are narrow transformations. Texts are split into words, each task encodes each distinct word
once, and merges within a word are applied with the segment trees in `merge_tree`.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.batches import (
    from_byte_view,
    byte_view,
    expand_ranges,
    concat_runs,
    map_slices,
    lengths_to_offsets,
    text_or_empty,
)
from tickloom.llm.merge_tree import GAP, MergeRules
from tickloom.llm.word_borders import WordSplitter

TOKEN_DTYPE = np.dtype("<i4")

_MAX_LOCKSTEP_WORD_LENGTH = 127
_LOCKSTEP_CELLS = 2**16
_CACHED_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: id-to-bytes and byte-to-id mappings, merge rules and special tokens."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a tokenizer file, by default `byte_bpe_50k.json` in the folder `$TOKENIZER_DIR`."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_standard_byte_level_bpe(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = _byte_alphabet()
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: text.encode() for text, token_id in special_ids.items()
        }
        for text, token_id in ids.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = text.translate(char_to_byte).encode("latin-1")
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        return cls(
            pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
                pa.binary(),
            ),
            np.array([ids[char] for char in alphabet], TOKEN_DTYPE),
            np.array(
                [(ids[a], ids[b], ids[a + b]) for a, b in pairs], TOKEN_DTYPE
            ).reshape(-1, 3),
            special_ids,
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text in full into `token_ids`, replacing any column of that name.

    Null and empty texts produce an empty array. Special tokens in the text map to their ids, but
    none are inserted. Rows are encoded independently, so duplicates are preserved and empty input
    gives empty output.
    """
    ids = map_slices(
        text_or_empty(text_col), lambda: Encoder(vocabulary).encode, "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into `decoded`, replacing any column of that name.

    Special tokens are included in the output. A null array decodes to an empty string, null and
    unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.spellings))
        )
        token_bytes = vocabulary.spellings.take(pc.if_else(in_vocab, ids, None))
        texts = concat_runs(
            token_bytes,
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    return docs.withColumn(
        "decoded", map_slices(col(ids_col), lambda: decode_slice, "string")
    )


class Encoder:
    """Per-task BPE encoder. Caches the first words it sees, which include the frequent ones."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._rules = MergeRules(vocabulary.merges)
        self._splitter = WordSplitter(vocabulary.special_ids)
        self._known_words = self._known_tokens = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. `texts` must not contain nulls."""
        data, offsets = byte_view(texts)
        boundaries = self._splitter.borders(data, offsets)
        n_cached = len(self._known_words)
        words = pa.concat_arrays([self._known_words, from_byte_view(data, boundaries)])
        words = words.dictionary_encode()
        tokens = pa.concat_arrays(
            [self._known_tokens, self._merge(words.dictionary[n_cached:])]
        )
        if words.dictionary.nbytes + tokens.nbytes <= _CACHED_BYTES:
            self._known_words, self._known_tokens = words.dictionary, tokens

        encoded = concat_runs(
            tokens.take(words.indices[n_cached:]), np.searchsorted(boundaries, offsets)
        )
        ids, id_offsets = byte_view(encoded)
        list_offsets = pa.array(id_offsets // TOKEN_DTYPE.itemsize, pa.int32())
        return pa.ListArray.from_arrays(list_offsets, ids.view(TOKEN_DTYPE))

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges to distinct `words`, returning each word's token ids packed as bytes."""
        data, offsets = byte_view(words)
        ids = self._vocabulary.byte_ids[data]
        lengths = np.diff(offsets)
        for bits in range(2, _MAX_LOCKSTEP_WORD_LENGTH.bit_length() + 1):
            length_bucket = np.flatnonzero(lengths >> (bits - 1) == 1)
            batch_size = _LOCKSTEP_CELLS >> bits
            for start in range(0, len(length_bucket), batch_size):
                batch = length_bucket[start : start + batch_size]
                positions = expand_ranges(offsets[batch], lengths[batch])
                mask = np.arange(1 << bits) < lengths[batch, None]
                padded = np.full(mask.shape, GAP)
                padded[mask] = ids[positions]
                ids[positions] = self._rules.merge_many(padded)[mask]

        def set_tokens(word_idx: int, tokens: list[int]) -> None:
            ids[offsets[word_idx] : offsets[word_idx + 1]] = GAP
            ids[offsets[word_idx] : offsets[word_idx] + len(tokens)] = tokens

        for word_idx in np.flatnonzero(lengths > _MAX_LOCKSTEP_WORD_LENGTH):
            set_tokens(
                word_idx,
                self._rules.merge_one(
                    ids[offsets[word_idx] : offsets[word_idx + 1]].tolist()
                ),
            )
        for text, token_id in self._vocabulary.special_ids.items():
            if (word_idx := words.index(text.encode()).as_py()) >= 0:
                set_tokens(word_idx, [token_id])
        is_token = ids != GAP
        return from_byte_view(
            ids[is_token], lengths_to_offsets(is_token)[offsets] * TOKEN_DTYPE.itemsize
        )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character table: visible bytes map to themselves, others to U+0100 up."""
    invisible = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


def _is_standard_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported)
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
