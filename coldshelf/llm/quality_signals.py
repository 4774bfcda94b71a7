"""Per-document inputs to the quality classifier: heuristic labelling functions and hashed features.

Both rely on text structure rather than a word list, so they work for any whitespace-delimited language.
"""

import operator
import string
from collections import Counter
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

from coldshelf.llm.hashing import mix64, hash_words

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS_TO_VOTE = 12

# Character classes, keyed by their code in the text shape. Other ASCII maps to "#" (symbol); non-ASCII maps to "a".
_CLASSES = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "0": string.digits,
    " ": string.whitespace,
    ".": ".,;:",
    "!": "!?",
    "-": "-'\"()",
}
_BYTE_TO_CLASS = {
    ord(char): ord(code) for code, chars in _CLASSES.items() for char in chars
}
_SHAPE_TABLE = bytes(
    _BYTE_TO_CLASS.get(byte, ord("#" if byte < 0x80 else "a")) for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_CLASS_NUMBERS = bytes.maketrans("".join([*_CLASSES, "#"]).encode(), bytes(range(8)))

_SHAPE_BUCKETS = 384
_WORD_BUCKETS = 128
_GAP_BUCKETS = 32
_TRIGRAM_BUCKETS = (mix64(np.arange(8**3, dtype=np.uint64)) % _SHAPE_BUCKETS).astype(
    np.intp
)
FEATURE_COUNT = _SHAPE_BUCKETS + _WORD_BUCKETS + _GAP_BUCKETS


class TextRatios(NamedTuple):
    """Character, word, bigram and line ratios of a text, used as input to the labellers."""

    symbols: float
    lower_case: float
    upper_case: float
    plain_words: float
    short_words: float
    clause_ends: float
    exclamations: float
    commonest_word: float
    stutters: float
    distinct_pairs: float
    distinct_lines: float


Labeller = Callable[[TextRatios], int]


def _vote(good: bool = False, bad: bool = False) -> int:
    return BAD if bad else GOOD if good else ABSTAIN


LABELLERS: Mapping[str, Labeller] = {
    "symbol_noise": lambda ratios: _vote(bad=ratios.symbols > 0.04),
    "shouting": lambda ratios: _vote(bad=ratios.upper_case > ratios.lower_case),
    "exclaiming": lambda ratios: _vote(bad=ratios.exclamations > 0.3),
    "few_letters": lambda ratios: _vote(bad=ratios.lower_case < 0.62),
    "no_function_words": lambda ratios: _vote(bad=ratios.short_words < 0.1),
    "one_word_dominates": lambda ratios: _vote(bad=ratios.commonest_word > 0.25),
    "stuttering": lambda ratios: _vote(bad=ratios.stutters > 0.2),
    "repeated_phrases": lambda ratios: _vote(bad=ratios.distinct_pairs < 0.45),
    "repeated_lines": lambda ratios: _vote(bad=ratios.distinct_lines < 0.4),
    "running_words": lambda ratios: _vote(
        good=ratios.plain_words - ratios.stutters > 0.8,
        bad=ratios.plain_words - ratios.stutters < 0.65,
    ),
    "punctuated_prose": lambda ratios: _vote(
        good=0.03 < ratios.clause_ends < 0.4
        and ratios.symbols < 0.02
        and ratios.stutters < 0.1
    ),
    "varied_prose": lambda ratios: _vote(
        good=ratios.distinct_pairs > 0.7 and ratios.short_words > 0.2
    ),
}


def apply_labellers(text: bytes, labellers: Mapping[str, Labeller]) -> tuple[int, ...]:
    """Return each labeller's vote. All abstain if the text is too short for its ratios to be reliable."""
    words = text.split()
    if len(words) < MIN_WORDS_TO_VOTE:
        return (ABSTAIN,) * len(labellers)
    shape = _text_shape(text)
    lines = [line for line in text.splitlines() if line.strip()]
    clause_ends = shape.count(b"a. ") + shape.count(b"a! ")
    ratios = TextRatios(
        symbols=shape.count(b"#") / len(shape),
        lower_case=shape.count(b"a") / len(shape),
        upper_case=shape.count(b"A") / len(shape),
        plain_words=(shape.count(b"a ") + clause_ends) / len(words),
        short_words=sum(map(shape.count, (b" a ", b" aa ", b" aaa "))) / len(words),
        clause_ends=clause_ends / len(words),
        exclamations=shape.count(b"! ") / len(words),
        commonest_word=max(Counter(words).values()) / len(words),
        stutters=sum(map(operator.eq, words, words[1:])) / len(words),
        distinct_pairs=len(set(zip(words, words[1:], strict=False))) / (len(words) - 1),
        distinct_lines=len(set(lines)) / len(lines),
    )
    return tuple(labeller(ratios) for labeller in labellers.values())


def features(text: bytes) -> np.ndarray:
    """Return hashed counts of a text's character-class trigrams, words, and gaps between repeated words.

    Each feature group is normalised to unit length so that text length does not determine the score.
    """
    class_ids = np.frombuffer(
        _text_shape(text).translate(_CLASS_NUMBERS), np.uint8
    ).astype(np.uint16)
    trigram_counts = np.bincount(
        class_ids[:-2] * 64 + class_ids[1:-1] * 8 + class_ids[2:], minlength=8**3
    )
    word_hashes = hash_words(text.split())
    positions = np.argsort(word_hashes, kind="stable")
    gaps = np.where(np.diff(word_hashes[positions]) == 0, np.diff(positions), 0)
    feature_groups = (
        np.bincount(_TRIGRAM_BUCKETS, trigram_counts, _SHAPE_BUCKETS),
        np.bincount(
            (word_hashes % _WORD_BUCKETS).astype(np.intp), minlength=_WORD_BUCKETS
        ),
        np.bincount(np.frexp(gaps)[1], minlength=_GAP_BUCKETS),
    )
    return np.sqrt(
        np.concatenate([counts / max(1, counts.sum()) for counts in feature_groups])
    )


def _text_shape(text: bytes) -> bytes:
    return b" " + text.translate(_SHAPE_TABLE, _CONTINUATION_BYTES) + b" "
