"""A byte-level BPE vocabulary, stored as flat arrays for lookups on the executors."""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa

NO_MERGE = np.iinfo(np.int32).max

# Tokenizer files map these bytes to the same code points, and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = (range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for BPE tokens and merges.

    ``seams[a, b]`` is true if any merge joins a token ending in byte ``a`` to one starting with byte ``b``.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    special_ids: dict[bytes, int]
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    seams: np.ndarray

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Load a ``tokenizers`` JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

        Only the calling process needs access to the file. Anything other than plain byte-level BPE raises
        ``ValueError``. Truncation and padding settings are ignored.
        """
        spec = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
        _require_byte_level(spec, name)
        vocab = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_token = {token_id: content for content, token_id in special_ids.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_token:
                id_to_token[token_id] = token.translate(byte_decoder).encode("latin-1")

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        merge_table = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32
        ).reshape(-1, 3)
        keys = _pair_keys(merge_table[:, 0], merge_table[:, 1])
        ranks = np.argsort(keys)
        can_merge = np.zeros((256, 256), bool)
        for left, right in merges:
            can_merge[byte_decoder[ord(left[-1])], byte_decoder[ord(right[0])]] = True
        return cls(
            tokens=pa.array(
                [
                    id_to_token.get(token_id, b"")
                    for token_id in range(max(id_to_token) + 1)
                ],
                pa.binary(),
            ),
            byte_ids=np.array([vocab[char] for char in byte_chars], np.int32),
            special_ids=special_ids,
            # Append a sentinel larger than any key so that binary search results stay in bounds.
            pair_keys=np.append(keys[ranks], np.iinfo(np.int64).max),
            pair_ranks=np.append(ranks, NO_MERGE).astype(np.int32),
            merged_ids=merge_table[:, 2].copy(),
            seams=can_merge,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair of token IDs by binary search, returning ``NO_MERGE`` if absent."""
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _bytes_to_unicode() -> list[str]:
    unused_code_points = iter(range(256, 512))
    printable = {byte for byte_range in _PRINTABLE_BYTES for byte in byte_range}
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def _require_byte_level(spec: dict, name: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
