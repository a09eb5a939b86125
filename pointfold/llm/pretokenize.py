r"""Pre-tokenization of UTF-8 bytes into words for byte-level BPE. Merges never cross a word boundary.

Vectorized comparisons of character classes reproduce the splits of the standard GPT-2 pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_ASCII = pa.array([chr(code) for code in range(128)])


def mark_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word starts, with one entry per byte plus one for the end of ``data``.

    ``text_offsets`` are the boundaries of the texts in ``data``, including 0 and ``len(data)``.
    """
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    classes = _byte_classes(data)
    is_space = classes == _SPACE
    starts = is_text_boundary.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    starts[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := _is_continuation_byte(data[last_spaces])).any():
        last_spaces -= is_continuation
    starts[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    classes = _classify_characters(_ASCII).take(data, mode="clip")
    non_ascii = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii]
    offsets = np.append(
        np.flatnonzero(~_is_continuation_byte(non_ascii_bytes)), len(non_ascii)
    ).astype(np.int32)
    characters = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(non_ascii_bytes)
    )
    classes[non_ascii] = np.repeat(_classify_characters(characters), np.diff(offsets))
    return classes


def _classify_characters(characters: pa.Array) -> np.ndarray:
    class_masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _SPACE: pc.match_substring_regex(characters, _WHITESPACE_PATTERN),
    }
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in class_masks.values()]
    return np.select(conditions, list(class_masks), _OTHER).astype(np.uint8)
