"""Pre-tokenize text into the pieces that byte-level BPE merges independently.

Which characters count as letters or digits depends on the regex engine's Unicode version. Token
ids must match tiktoken, which uses Unicode 16, so newer characters are treated as symbols.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import regex

# The split pattern published with GPT-2: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of the letters and digits assigned after Unicode 16.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CLASS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_NEWER_UNICODE_RANGES}]"
)
_PLACEHOLDER_SYMBOL = "#"
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)


def pretokenize(texts: pa.StringArray) -> list[list[str]]:
    """Split each text with ``SPLIT_PATTERN``. Concatenating the pieces reproduces the text."""
    strings = texts.to_numpy(zero_copy_only=False)
    pieces = list(map(_SPLIT_REGEX.findall, strings))
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _NEWER_UNICODE_CLASS)
    ).to_pylist():
        matches = _SPLIT_REGEX.finditer(
            regex.sub(_NEWER_UNICODE_CLASS, _PLACEHOLDER_SYMBOL, strings[row])
        )
        pieces[row] = [strings[row][match.start() : match.end()] for match in matches]
    return pieces
