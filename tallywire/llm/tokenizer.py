"""Byte-pair encoding (BPE) tokenization of text columns."""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tallywire.llm.arrays import sizes_to_offsets, lists
from tallywire.llm.text import dictionary_encode_slices

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that the byte-level rank files expect, minus the rule that splits off the
# last character of a whitespace run. As a lookahead, that rule overflows on very long runs.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)

# Unicode whitespace characters, and a regex matching the split points of the omitted rule.
_SPACES = r"\t-\r \x85\xa0  -     　"
_BEFORE_LAST_SPACE = re.compile(f"(?<=[{_SPACES}])(?=[{_SPACES}][^{_SPACES}])")


class Tokenizer:
    """A BPE tokenizer loaded from a rank file, by default the one in the ``TOKENIZER_DIR`` directory.

    The file is read on the driver and the vocabulary is serialized with the tasks. An ``end`` token is
    appended to every text, and nulls are treated as empty. Texts and words of any length are encoded exactly.
    """

    def __init__(self, path: str | Path | None = None) -> None:
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.end = max(ranks.values()) + 1

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        codes, pieces, offsets = _pretokenize(texts)
        token_counts = np.array(
            [len(self._encode_piece(piece)) for piece in pieces], np.int64
        )
        return pa.array(np.diff(sizes_to_offsets(token_counts[codes])[offsets]) + 1)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        codes, pieces, offsets = _pretokenize(texts)
        tokens = pa.array(map(self._encode_piece, pieces), pa.list_(pa.int32())).take(
            codes
        )
        offsets = tokens.offsets.to_numpy()[offsets]
        return lists(
            offsets + np.arange(len(offsets)),
            np.insert(tokens.flatten().to_numpy(), offsets[1:], self.end),
        )

    def _encode_piece(self, piece: str) -> list[int]:
        return [
            token
            for part in _BEFORE_LAST_SPACE.split(piece)
            for token in self.encoding.encode_ordinary(part)
        ]


def _pretokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into pieces and return their dictionary indices, the distinct pieces and per-text offsets.

    The pattern always splits before a space adjacent to a visible character. Splitting there does not
    change the tokens, and each distinct word only needs to be encoded once.
    """
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b"".join([*parts, b"\n"])
    starts = sizes_to_offsets([len(part) for part in parts])
    byte_values = np.frombuffer(data, np.uint8)
    is_visible = (byte_values > 0x20) & (byte_values < 0x7F)
    is_visible[starts] = False
    split_points = (byte_values == 0x20) & (
        np.roll(is_visible, 1) | np.roll(is_visible, -1)
    )
    split_points[starts] = True
    split_points = np.flatnonzero(split_points)
    codes, pieces = dictionary_encode_slices(data, split_points)
    return (
        codes,
        pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False),
        np.searchsorted(split_points, starts),
    )
