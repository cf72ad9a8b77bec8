"""Secret candidate extraction, and the features used to separate real secrets from false positives."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Candidate patterns, most specific first. Group 1 captures the value. Each must match identically in RE2 and Python.
PATTERNS = {
    "private_key": r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*(?:-----END [A-Z ]{0,31}-----)?)",
    "issued_token": (
        r"\b((?:AKIA|ASIA)[A-Z0-9]{16}"
        r"|(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|npm_|hf_)[A-Za-z0-9_-]{16,}"
        r"|eyJ[A-Za-z0-9_-]{8,}(?:\.[A-Za-z0-9_-]{8,}){0,2})"
    ),
    "url_password": r"://[^\s:/@]{1,64}:([^\s/@]{3,128})@",
    "assigned_value": (
        r"(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|credentials?|key|auth)[\"']?"
        r"[^\w\s]{0,3}[ \t]{0,8}(?::=|=>|[:=])[^\w\s\"']{0,3}[ \t]{0,8}[\"']?([^\s\"',;]{6,})"
    ),
    "opaque_string": r"([A-Za-z0-9+/_-]{24,}={0,2})",
}
CONTEXT_CHARS = 60

# Keywords in a candidate's context or path that make it more or less likely to be a secret.
_HINTS = {
    "credential": "access api apikey auth authorization bearer credential credentials key passphrase passwd password "
    "private pwd secret token",
    "identifier": "blob build checksum commit digest etag fingerprint guid hash id integrity md order ref request rev "
    "revision sha trace uuid version",
    "example": "changeme demo dummy example fake mock placeholder public redacted sample your",
    "test_path": "doc docs examples fixture fixtures lock readme spec test tests vendor",
    "live_path": "conf config deploy env prod production secrets settings",
}
_HINT_INDEX_BY_WORD = {
    word: index for index, words in enumerate(_HINTS.values()) for word in words.split()
}
MIN_WORD_LETTERS, MAX_WORD_LETTERS = 4, 24

_WORD_BUCKETS = 16
_WORD_PATTERN = re.compile(r"[A-Z]+(?![^\W\dA-Z_])|[A-Z]?[^\W\dA-Z_]+")
# Character classes: lowercase, uppercase, digit and other.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CHAR_CLASS_BY_BYTE = np.select(
    [np.isin(range(256), list(chars.encode())) for chars in _CHAR_CLASSES], [0, 1, 2], 3
)


class Candidate(NamedTuple):
    """A potential secret. `start` is a 0-based code point offset; `before` and `after` hold the surrounding text."""

    row: int
    start: int
    kind: str
    value: str
    before: str
    after: str


def extract_candidates(texts: pa.Array) -> Iterator[Candidate]:
    """Scan each text in full and yield its candidates. Overlapping matches resolve to the more specific kind."""
    # Prefilter with RE2, which is much faster than Python's re but doesn't return match positions here.
    match_mask = np.array(
        [
            pc.match_substring_regex(texts, pattern).to_pylist()
            for pattern in PATTERNS.values()
        ]
    )
    for row in np.flatnonzero(match_mask.any(axis=0)).tolist():
        text = texts[row].as_py()
        covered = bytearray(len(text))
        for (kind, pattern), has_match in zip(PATTERNS.items(), match_mask[:, row]):
            for match in re.finditer(pattern, text, re.ASCII) if has_match else ():
                start, stop = match.span(1)
                if covered.find(1, start, stop) < 0:
                    covered[start:stop] = b"\x01" * (stop - start)
                    before = text[max(0, start - CONTEXT_CHARS) : start]
                    after = text[stop : stop + CONTEXT_CHARS]
                    yield Candidate(row, start, kind, match[1], before, after)


class Featurizer:
    """Builds features from a finding's length, character transitions, dictionary coverage, path and context words."""

    def __init__(self, dictionary: Iterable[str]) -> None:
        self._dictionary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in {*dictionary, *_HINT_INDEX_BY_WORD}:
            if len(word) >= MIN_WORD_LETTERS:
                self._dictionary.add_word(word)
        self._dictionary.make_automaton()

    def features(
        self, kind: str, value: str, path: str, before: str, after: str
    ) -> list[float]:
        # Only context on the same line as the candidate is informative.
        preceding = _split_words(before.rpartition("\n")[2])[::-1]
        following = _split_words(after.partition("\n")[0])
        return [
            len(value),
            *(kind == pattern_kind for pattern_kind in PATTERNS),
            *_extract_char_features(value),
            self._coverage(value.lower()),
            *_count_hint_words(_split_words(value)),
            *_count_hint_words(_split_words(path)),
            *_count_hashed_words(_split_words(path)),
            *_count_hint_words(preceding[:1]),
            *_count_hint_words(preceding[:3]),
            *_count_hint_words(following[:2]),
            *_count_hashed_words(preceding[:3] + following[:2]),
        ]

    def _coverage(self, value: str) -> float:
        """Return the fraction of characters covered by at least one dictionary word."""
        covered = bytearray(len(value))
        for end_index, length in self._dictionary.iter(value):
            covered[end_index + 1 - length : end_index + 1] = b"\x01" * length
        return covered.count(1) / max(len(value), 1)


def _extract_char_features(value: str) -> list[float]:
    """Compute character class transition rates, the rates of repeated and sequential bytes, and Shannon entropy."""
    codes = np.frombuffer(value.encode().ljust(2), np.uint8)
    classes = _CHAR_CLASS_BY_BYTE[codes]
    deltas = np.diff(codes.astype(np.int16))
    transitions = np.bincount(4 * classes[:-1] + classes[1:], minlength=16) / len(
        deltas
    )
    frequencies = np.unique(codes, return_counts=True)[1] / len(codes)
    entropy = -(frequencies @ np.log2(frequencies))
    return [
        *transitions.tolist(),
        1 - transitions[::5].sum(),
        np.mean(deltas == 0),
        np.mean(deltas == 1),
        entropy,
    ]


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _count_hint_words(words: list[str]) -> list[int]:
    hint_indices = [_HINT_INDEX_BY_WORD.get(word) for word in words]
    return [hint_indices.count(index) for index in range(len(_HINTS))]


def _count_hashed_words(words: list[str]) -> list[int]:
    buckets = [zlib.crc32(word.encode()) % _WORD_BUCKETS for word in words]
    return [buckets.count(bucket) for bucket in range(_WORD_BUCKETS)]
