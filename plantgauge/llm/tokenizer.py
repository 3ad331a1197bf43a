"""Byte-level BPE tokenizer data: vocabulary, merge rules and character classes for pre-tokenization."""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Regex, normalizers

from plantgauge.llm.arrays import code_points

DEFAULT_FILE = "byte_bpe_50k.json"

# Merges never cross piece (pre-token) boundaries. A piece is a contraction, a run of whitespace, or a
# run of one other character class with an optional leading space.
OTHER, LETTER, NUMBER, SPACE, MARKER = range(5)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Valid text has no surrogates, so they serve as sentinels: the first for end of text, the rest for special tokens.
MARKERS = range(0xD800, 0xE000)
END = chr(MARKERS[0])


@dataclass(frozen=True)
class ByteBpe:
    """Lookup tables for encoding, decoding and counting tokens. Their size depends only on the vocabulary.

    Attributes:
        tokens: Token bytes, indexed by token id.
        byte_ids: Token id of each single byte.
        merges: Rows of (left id, right id, merged id), ordered by rank.
        special_ids: Ids of the special tokens, which encode as a single token wherever they occur.
        classes: Character class of each code point.
    """

    tokens: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]
    classes: np.ndarray

    @classmethod
    def load(cls, path: str | Path | None = None) -> ByteBpe:
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        Raises:
            ValueError: If the file uses features beyond plain byte-level BPE, or its merge order
                could not have been produced by training.
        """
        spec = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}

        byte_decoder = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
        id_to_token = {
            token_id: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        id_to_token |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            int,
        ).reshape(-1, 3)
        ranks = np.arange(len(merges))
        rank_by_token = np.full(len(tokens), -1)
        rank_by_token[merges[:, 2]] = ranks
        if (rank_by_token[merges[:, 2]] != ranks).any() or (
            rank_by_token[merges[:, :2]] >= ranks[:, None]
        ).any():
            raise ValueError("every merge must make a new token out of earlier ones")
        return cls(
            tokens,
            np.array([vocab[char] for char in alphabet], np.int32),
            merges,
            special_ids,
            _classes(),
        )

    def marked(self, texts: Iterable[str]) -> list[str]:
        """Replace each special token in the texts with its sentinel character."""
        if not self.special_ids:
            return list(texts)
        markers = {
            token: chr(marker) for token, marker in zip(self.special_ids, MARKERS[1:])
        }
        pattern = re.compile(
            "|".join(map(re.escape, sorted(markers, key=len, reverse=True)))
        )
        return [pattern.sub(lambda match: markers[match[0]], text) for text in texts]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or -1 if the pair has no merge or an id is negative."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    @cached_property
    def token_array(self) -> pa.Array:
        """``tokens`` as an Arrow binary array."""
        return pa.array(self.tokens, pa.binary())

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(self.merges[:, 0] << 32 | self.merges[:, 1])


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
        or len(spec["added_tokens"]) >= len(MARKERS)
    ):
        raise ValueError(
            "only plain byte-level BPE, without normalizer, prefixes or suffixes, is supported"
        )


def _byte_alphabet() -> str:
    """Return the byte-to-Unicode mapping: visible bytes map to themselves, the rest to code points from U+0100 up."""
    fallback_chars = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    )


@cache
def _classes() -> np.ndarray:
    """Classify code points with the ``tokenizers`` regex engine, since classes depend on the Unicode version."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    classes[MARKERS] = MARKER
    characters = (
        np.flatnonzero(classes == OTHER).astype("<u4").tobytes().decode("utf-32-le")
    )
    for char_class, exclude_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        classes[
            code_points(
                normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
                    characters
                )
            )
        ] = char_class
    return classes
