"""Normalize obfuscated text so that it can be matched against a word list."""

import re
import unicodedata

# Lowercase Cyrillic, Greek and Latin homoglyphs of ASCII letters. The letter l maps to i because
# 1, ! and I can represent either.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "lіιıł",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
_HOMOGLYPH_TABLE = str.maketrans(
    {glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs}
)
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = str.maketrans("0134578@$!", "oieastbasi")
_LEETSPEAK_SYMBOLS = "@$!"
_LEETSPEAK_PATTERN = re.compile(rf"[0-9{_LEETSPEAK_SYMBOLS}][0-9{_LEETSPEAK_SYMBOLS}]*")


class _CharNormalizationCache(dict):
    """Lazily populated mapping from each code point to its normalized string."""

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code_point)).casefold()
        base_chars = [
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
        ]
        cleaned = "".join(
            char if char.isalnum() or char in _LEETSPEAK_SYMBOLS else " "
            for char in base_chars
        )
        self[code_point] = cleaned.translate(_HOMOGLYPH_TABLE)
        return self[code_point]


_CHAR_NORMALIZATION_CACHE = _CharNormalizationCache()


def normalize_words(text: str) -> list[str]:
    """Split ``text`` into normalized words.

    Folds case, strips accents and invisible characters, and replaces homoglyphs and leetspeak. Digits are
    decoded only next to a letter, so numbers are preserved. Trailing symbols are treated as punctuation.
    """
    return _LEETSPEAK_PATTERN.sub(
        _decode_leetspeak, text.translate(_CHAR_NORMALIZATION_CACHE)
    ).split()


def _decode_leetspeak(run: re.Match) -> str:
    start, end = run.span()
    if run.string[end : end + 1].isalpha():
        return run[0].translate(_LEETSPEAK_TABLE)
    stripped = run[0].rstrip(_LEETSPEAK_SYMBOLS)
    return (
        stripped.translate(_LEETSPEAK_TABLE)
        if run.string[start - 1 : start].isalpha()
        else stripped
    ) + " "
