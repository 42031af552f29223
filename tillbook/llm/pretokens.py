r"""Split texts into the pre-tokens that a byte-level BPE tokenizer encodes independently.

Boundaries are computed for a whole batch from character classes, and match the byte-level regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Collection
from functools import cache
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.arrays import to_binary_array
from tillbook.llm.text import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
LETTER, NUMBER, OTHER, SPACE = range(4)
# English contraction suffixes, which the regex splits off together with their apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onward.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def byte_alphabet() -> str:
    """Return the character that represents each byte in a byte-level vocabulary."""
    fallback_code_points = count(0x100)
    return "".join(
        chr(byte if byte in VISIBLE_BYTES else next(fallback_code_points))
        for byte in range(256)
    )


def read_tokenizer(path: str | None = None) -> dict:
    """A byte-level BPE tokenizer file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Only the submitting machine needs the file. One that splits texts another way is refused.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    spec = json.loads(file.read_text(encoding="utf-8"))
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    model["merges"] = [
        m.split(" ") if isinstance(m, str) else m for m in model["merges"]
    ]
    return spec


def pretokenize(
    texts: Texts, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, the texts as indices into them, and each text's bounds.

    Each occurrence of a special token is one pre-token, and the text around it is split separately.
    """
    n_bytes = len(texts.data)
    special_spans = _find_special_token_spans(texts, special_tokens)
    hard_boundaries = np.zeros(n_bytes + 1, bool)
    hard_boundaries[texts.bounds] = True
    hard_boundaries[[offset for span in special_spans for offset in span]] = True
    boundaries = _piece_boundary_mask(texts, hard_boundaries)
    for start, end in special_spans:
        boundaries[start + 1 : end] = False
    starts = np.flatnonzero(boundaries)
    pretokens = to_binary_array(texts.data, starts).dictionary_encode()
    return (
        pretokens.dictionary,
        pretokens.indices.to_numpy(),
        np.searchsorted(starts, texts.bounds),
    )


def _find_special_token_spans(
    texts: Texts, special_tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    present_tokens = sorted(
        (token for token in special_tokens if token in texts.data),
        key=len,
        reverse=True,
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    spans = pairwise(texts.bounds.tolist())
    return [
        match.span() for span in spans for match in pattern.finditer(texts.data, *span)
    ]


def _piece_boundary_mask(texts: Texts, hard_boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts and the end offset. No pre-token crosses a hard boundary."""
    char_classes = texts.classes(_classify_character)
    boundaries = hard_boundaries.copy()
    padded_bytes = np.frombuffer(texts.data + bytes(3), np.uint8)
    boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. A plain space becomes the word's prefix.
    is_space = char_classes == SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1])
    boundaries[last_spaces[padded_bytes[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation_byte := padded_bytes[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    boundaries[last_spaces] = True

    apostrophes = np.flatnonzero(boundaries[:-1] & (texts.octets == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (padded_bytes[matches + offset] == letter)
                & ~hard_boundaries[matches + offset]
            ]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries


@cache
def _classify_character(char: str) -> int:
    """Classify ``char`` with the tokenizers library, since regex engines differ in Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "0"), (OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + char)) == 1:
            return char_class
    return SPACE
