"""Normalize text to plain lowercase words, reversing common obfuscation techniques."""

import re
import unicodedata
from functools import lru_cache

# Cyrillic, Greek and uncommon Latin letters, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒь",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏł",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟø",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_INVISIBLE_CATEGORIES = ("Mn", "Me", "Cf")
_NOT_ASCII = re.compile(r"[^\x00-\x7f]")
# Symbols are treated as letters only inside a word; @ and $ also match at the start of one.
_LEET_SYMBOL_IN_WORD = re.compile(r"[@$!](?=[@$]?[^\W_])(?<!\W!)(?<!^!)")
_ASCII_FOLD_TABLE = "".join(
    LEET_DIGITS.get(character, character.lower()) if character.isalnum() else " "
    for character in map(chr, range(128))
)
# The digit 1 can replace either l or i, so all three must normalize to the same letter.
_BYTE_FOLD_TABLE = _ASCII_FOLD_TABLE.replace("l", "i").encode() + bytes(range(128, 256))


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, stripping accents and replacing homoglyphs and leetspeak."""
    if not text.isascii():
        text = _NOT_ASCII.sub(lambda match: _normalize_character(match[0]), text)
    text = _LEET_SYMBOL_IN_WORD.sub(lambda match: LEET_SYMBOLS[match[0]], text)
    return text.encode().translate(_BYTE_FOLD_TABLE).decode().split()


@lru_cache(maxsize=1 << 16)
def _normalize_character(character: str) -> str:
    normalized = []
    for part in unicodedata.normalize(
        "NFKD", _HOMOGLYPH_TO_LATIN.get(character, character)
    ):
        category = unicodedata.category(part)
        if category not in _INVISIBLE_CATEGORIES:
            letter = (
                _HOMOGLYPH_TO_LATIN.get(part)
                or _HOMOGLYPH_TO_LATIN.get(part.swapcase())
                or part.casefold()
            )
            normalized.append(letter if category[0] in "LMN" else " ")
    return "".join(normalized)
