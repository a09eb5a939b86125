"""Byte-level BPE encoding and decoding of a text column, without a shuffle.

Each task concatenates the symbols of a slice's distinct words into one array. Each vectorized pass merges
the lowest-ranked pair in every word and removes finished words from the array, so the number of passes
depends on the longest word, not the amount of text. To reduce the number of passes, words are first split
between any two bytes that no merge can join, which does not affect the resulting tokens.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.llm.batches import (
    to_byte_buffer,
    map_slices,
    get_offsets,
    from_byte_buffer,
    sanitize_text,
)
from pointfold.llm.pretokenize import mark_word_starts
from pointfold.llm.vocabulary import NO_MERGE, Vocabulary


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each text in full and return the ``keep`` columns (all by default) plus ``token_ids``.

    Null or empty text yields no tokens, and special token strings map to their ids. Each input row
    produces one output row, independent of other rows. An existing ``token_ids`` column is replaced.
    """
    schema = "token_ids array<int>"
    return map_slices(
        docs,
        sanitize_text(text),
        lambda texts: [_encode(texts, vocabulary)],
        schema,
        keep,
    )


def decode(
    rows: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode the ``ids`` column and return the ``keep`` columns (all by default) plus ``decoded``.

    Special tokens are included in the output, null and unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. A null list decodes to an empty string.
    """
    id_lists = F.coalesce(
        F.col(ids).cast("array<bigint>"), F.array().cast("array<bigint>")
    )
    return map_slices(
        rows,
        id_lists,
        lambda batch: [_decode(batch, vocabulary)],
        "decoded string",
        keep,
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Encode and decode in one pass, adding ``n_tokens``, ``token_bytes`` and ``decoded``.

    ``token_bytes`` holds the ids as little-endian 32-bit integers, the format that trainers read.
    """

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = _encode(texts, vocabulary)
        offsets = get_offsets(ids).astype(np.int64)
        token_bytes = from_byte_buffer(
            ids.values.to_numpy().astype("<u4").view(np.uint8), 4 * offsets
        )
        return [pa.array(np.diff(offsets)), token_bytes, _decode(ids, vocabulary)]

    schema = "n_tokens bigint, token_bytes binary, decoded string"
    return map_slices(docs, sanitize_text(text), encode_and_decode, schema, keep)


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, text_offsets = to_byte_buffer(texts)
    special_spans = _find_special_token_spans(data, text_offsets, vocabulary)
    is_word_start = mark_word_starts(data, np.append(text_offsets, special_spans))
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_word_start)
    words = from_byte_buffer(data, word_offsets).dictionary_encode()

    # Append the special tokens after the distinct words, each as a single-id list.
    indices = words.indices.to_numpy().copy()
    indices[np.searchsorted(word_offsets, special_spans[:, 0])] = len(
        words.dictionary
    ) + np.arange(len(special_spans))
    special_ids = [
        [vocabulary.special_ids[data[start:end].tobytes()]]
        for start, end in special_spans
    ]
    encoded_words = _merge_words(words.dictionary, vocabulary)
    ids_per_word = pa.concat_arrays(
        [encoded_words, pa.array(special_ids, encoded_words.type)]
    ).take(indices)
    first_word_indices = np.searchsorted(word_offsets, text_offsets)
    return pa.ListArray.from_arrays(
        get_offsets(ids_per_word)[first_word_indices], ids_per_word.values
    )


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    spans = [
        match.span()
        for bounds in pairwise(offsets.tolist())
        for match in pattern.finditer(data, *bounds)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _merge_words(words: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply BPE merges and return the token ids of each word."""
    data, offsets = to_byte_buffer(words)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.seams[data[:-1], data[1:]]
    is_boundary[offsets] = True
    piece_ids = np.cumsum(is_boundary, dtype=np.int32)
    ids, token_piece_ids = _merge_pieces(
        vocabulary.byte_ids[data], piece_ids[:-1], vocabulary
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(token_piece_ids, piece_ids[offsets]), ids
    )


def _merge_pieces(
    symbols: np.ndarray, piece_ids: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges within each run of equal ``piece_ids`` and return the final symbols and their piece ids.

    ``ranks[i]`` is the rank of the merge of symbols ``i`` and ``i + 1``.
    """
    ranks = np.full(len(symbols), NO_MERGE, np.int32)
    stale = np.ones(len(symbols), bool)
    done_symbols = [symbols[:0]]
    done_piece_ids = [piece_ids[:0]]

    while len(symbols):
        same_piece = piece_ids[:-1] == piece_ids[1:]
        stale_pairs = np.flatnonzero((stale[:-1] | stale[1:]) & same_piece)
        ranks[stale_pairs] = vocabulary.ranks(
            symbols[stale_pairs], symbols[stale_pairs + 1]
        )
        piece_starts = np.append(0, np.flatnonzero(~same_piece) + 1)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, piece_starts),
            np.diff(piece_starts, append=len(symbols)),
        )

        finished = min_ranks == NO_MERGE
        done_symbols.append(symbols[finished])
        done_piece_ids.append(piece_ids[finished])
        merges = _without_overlaps(np.flatnonzero((ranks == min_ranks) & ~finished))
        symbols[merges] = vocabulary.merged_ids[ranks[merges]]
        ranks[merges] = NO_MERGE
        stale[:] = False
        stale[merges] = True
        finished[merges + 1] = True
        active = np.flatnonzero(~finished)
        symbols = symbols[active]
        piece_ids = piece_ids[active]
        ranks = ranks[active]
        stale = stale[active]

    piece_ids = np.concatenate(done_piece_ids)
    order = np.argsort(piece_ids, kind="stable")
    return np.concatenate(done_symbols)[order], piece_ids[order]


def _without_overlaps(merges: np.ndarray) -> np.ndarray:
    """Resolve overlapping merges, as in ``aaaa``, by keeping every other one starting from the left."""
    run_starts = np.where(np.diff(merges, prepend=-2) > 1, merges, 0)
    return merges[(merges - np.maximum.accumulate(run_starts)) & 1 == 0]


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(vocabulary.tokens))
    data, token_offsets = to_byte_buffer(
        vocabulary.tokens.take(pa.array(ids, mask=is_unknown))
    )
    offsets = get_offsets(id_lists)
    texts = from_byte_buffer(data, token_offsets[offsets - offsets[0]])
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
