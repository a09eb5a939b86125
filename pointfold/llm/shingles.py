"""Conversion of texts to sets of hashed word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pointfold.llm.batches import offsets_from_lengths

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit hashes of each text's ``width``-word shingles, in ascending order.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words produces
    one shingle, and a text with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten().dictionary_encode()
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]

    # Zero-pad each text to complete short shingles and keep windows from crossing into the next text.
    padding = width - 1
    n_words = np.bincount(text_indices, minlength=len(texts))
    starts = offsets_from_lengths(n_words + padding)
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[np.arange(len(text_indices)) + padding * text_indices] = word_hashes[
        words.indices.to_numpy()[is_word]
    ]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        window_hashes += padded[offset : offset + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)

    n_shingles = np.maximum(n_words - padding, np.minimum(n_words, 1))
    for start, count in zip(starts[:-1].tolist(), n_shingles.tolist(), strict=True):
        sorted_hashes = np.sort(window_hashes[start : start + count].view(np.int64))
        yield np.append(
            sorted_hashes[:1],
            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
        )
