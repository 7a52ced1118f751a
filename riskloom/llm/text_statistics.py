"""Text statistics that distinguish prose from low-quality text in any space-delimited language.

Line break positions are deliberately ignored, so that models do not learn to reject good prose
that is hard-wrapped.
"""

import unicodedata
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from riskloom.llm.texts import map_text

_SENTENCE_ENDS = ".!?。！？"
_LETTER, _CAPITAL, _DIGIT, _SPACE, _SENTENCE_END, _PUNCTUATION, _SYMBOL = range(7)
# The type-token ratio falls with text length, so it is measured over chunks of this many words.
_CHUNK_WORDS = 500


class TextStatistics(NamedTuple):
    """Statistics for a single text.

    Shares are fractions of the characters, words, word trigrams or non-blank lines, and are 0 when
    the denominator is 0.
    """

    chars: float
    words: float
    letter_share: float
    capital_share: float
    digit_share: float
    space_share: float
    sentence_end_share: float
    punctuation_share: float
    symbol_share: float
    char_entropy: float
    mean_word_length: float
    word_length_deviation: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    repeated_triple_share: float
    repeated_line_share: float
    repeated_line_char_share: float


STATISTICS = TextStatistics._fields


def text_statistics(text: Column | str) -> Column:
    """Compute a `TextStatistics` struct over the full text. Null or empty text gives all zeros."""
    return map_text(
        _compute_statistics, text, ", ".join(f"{name} double" for name in STATISTICS)
    )


def _classify_char(char: str) -> int:
    if char.isspace():
        return _SPACE
    if char in _SENTENCE_ENDS:
        return _SENTENCE_END
    category = unicodedata.category(char)
    if char in ",;:'\"" or category in ("Pd", "Ps", "Pe", "Pi", "Pf"):
        return _PUNCTUATION
    if category == "Lu":
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)


# Code points beyond this lookup table (mostly emoji) are clamped to its last entry, a symbol.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(2**16)], np.uint8
)


def _safe_ratio(numerator: float, denominator: float) -> float:
    return float(numerator / denominator) if denominator > 0 else 0.0


def _compute_statistics(text: str) -> TextStatistics:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    char_counts = np.bincount(np.minimum(code_points, len(_CHAR_CLASSES) - 1))
    distinct_chars = np.flatnonzero(char_counts)
    char_shares = char_counts[distinct_chars] / max(len(text), 1)
    class_shares = np.bincount(
        _CHAR_CLASSES[distinct_chars], char_shares, _SYMBOL + 1
    ).tolist()

    words = text.split()
    chunks = (
        words[start : start + _CHUNK_WORDS]
        for start in range(0, len(words), _CHUNK_WORDS)
    )
    word_lengths = np.fromiter(map(len, words), np.float64, len(words))
    trigrams = np.sort(
        np.fromiter(map(hash, zip(words, words[1:], words[2:])), np.int64)
    )
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    distinct_lines = set(lines)
    line_chars = sum(map(len, lines))
    return TextStatistics(
        chars=float(len(text)),
        words=float(len(words)),
        letter_share=class_shares[_LETTER] + class_shares[_CAPITAL],
        capital_share=class_shares[_CAPITAL],
        digit_share=class_shares[_DIGIT],
        space_share=class_shares[_SPACE],
        sentence_end_share=class_shares[_SENTENCE_END],
        punctuation_share=class_shares[_PUNCTUATION],
        symbol_share=class_shares[_SYMBOL],
        char_entropy=float(char_shares @ np.log2(1 / char_shares)),
        mean_word_length=_safe_ratio(word_lengths.sum(), len(words)),
        word_length_deviation=float(word_lengths.std()) if words else 0.0,
        short_word_share=_safe_ratio(np.count_nonzero(word_lengths <= 3), len(words)),
        distinct_word_share=_safe_ratio(sum(map(len, map(set, chunks))), len(words)),
        top_word_share=_safe_ratio(max(Counter(words).values(), default=0), len(words)),
        repeated_triple_share=_safe_ratio(
            np.count_nonzero(trigrams[1:] == trigrams[:-1]), len(trigrams)
        ),
        repeated_line_share=_safe_ratio(len(lines) - len(distinct_lines), len(lines)),
        repeated_line_char_share=_safe_ratio(
            line_chars - sum(map(len, distinct_lines)), line_chars
        ),
    )
