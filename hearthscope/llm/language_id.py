"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its typical character n-grams. The filters share their hash functions and are
stored side by side, one bit per language in each cell, so one probe returns a mask of all languages that contain an
n-gram. Hits are counted per language and corrected for false positives, and the top-scoring language is predicted.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthscope.llm.arrays import lengths_to_offsets, splitmix64, split_batches
from hearthscope.llm.frames import (
    bounded_sample,
    as_long_id,
    limit_arrow_batches,
    map_batches,
    as_valid_utf8,
)
from hearthscope.llm.models import load_arrays, save_arrays
from hearthscope.operators.ranking import top_k
from hearthscope.sources.workspace import materialize_as_table

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MAX_ORDER = 5

# Each probe derives its cell index from a different bit range of the n-gram hash.
_PROBE_SHIFTS = (40, 16)
_CHARS_PER_BLOCK = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. `cells` has a row per cell and a bit per language; `languages` is in tie-break order."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each hashed n-gram, a bitmask of the languages whose filter contains it."""
        first, second = _probe_positions(ngrams, len(self.cells))
        return self.cells.take(first, axis=0) & self.cells.take(second, axis=0)

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.languages)), np.int64)
        n_ngrams = np.zeros(len(texts), np.int64)
        for text_indices, starts, symbols in _iter_symbol_blocks(texts):
            for ngrams, is_ngram in _hash_ngrams(symbols):
                masks = self.masks(ngrams) * is_ngram[:, None]
                np.add.at(n_ngrams, text_indices, _popcounts(is_ngram, starts))
                for lang_index in range(len(self.languages)):
                    hit_flags = masks[:, lang_index // 8] & (1 << lang_index % 8)
                    np.add.at(
                        hits[:, lang_index], text_indices, _popcounts(hit_flags, starts)
                    )
        # Correct for Bloom filter false positives: hits = true + (all - true) * rate.
        scores = (
            hits / np.maximum(n_ngrams, 1)[:, None] - self.false_positive_rates
        ) / (1 - self.false_positive_rates)
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            scores.max(axis=1).clip(0, 1) * has_letter,
        )


def train_filters(
    documents: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 3000,
    ngrams_per_language: int = 60_000,
    n_cells: int = 1 << 20,
    max_ratio: float = 4.0,
) -> LanguageFilters:
    """Train the filters on at most `texts_per_language` distinct, untruncated texts per language, sampled by hash.

    Each filter stores its language's most frequent n-grams, excluding those over `max_ratio` times as common in
    another language, since quotations and mislabelled rows would otherwise contaminate every filter. Rows with a null
    label or no letters are ignored. If no rows remain, the returned filters contain no languages.
    """
    if not 8 <= n_cells <= 1 << 24 or n_cells & (n_cells - 1):
        raise ValueError("the number of cells must be a power of two from 8 to 2^24")
    labelled = documents.select(
        F.col(lang_col).cast("string").alias("lang"),
        as_valid_utf8(text_col).alias("text"),
    )
    labelled = labelled.filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    sample = bounded_sample(labelled, texts_per_language, per="lang")
    counts = map_batches(sample, _count_ngrams, "lang string, ngram long, n long")
    counts = materialize_as_table(
        counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )

    totals = dict(counts.groupBy("lang").agg(F.sum("n")).take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"`{lang_col}` has more than {MAX_LANGUAGES} values")
    if not totals:
        return LanguageFilters((), np.zeros((n_cells, 0), np.uint8), np.zeros(0))
    total = F.create_map(
        *(F.lit(value) for lang, n in totals.items() for value in (lang, float(n)))
    )[F.col("lang")]
    frequencies = counts.withColumn("share", F.col("n") / total)
    frequencies = frequencies.withColumn(
        "top_share", F.max("share").over(Window.partitionBy("ngram"))
    )
    candidates = frequencies.filter(F.col("share") * max_ratio >= F.col("top_share"))

    def build_bloom_filter(group: pa.Table) -> pa.Table:
        bits = np.zeros(n_cells, bool)
        bits[
            np.concatenate(
                _probe_positions(group["ngram"].to_numpy().view(np.uint64), n_cells)
            )
        ] = True
        return pa.table(
            {"lang": group["lang"].slice(0, 1), "bits": [np.packbits(bits).tobytes()]}
        )

    top_ngrams = top_k(candidates, ["lang"], "n", "ngram", ngrams_per_language).select(
        "lang", "ngram"
    )
    bitsets = dict(
        top_ngrams.groupBy("lang")
        .applyInArrow(build_bloom_filter, "lang string, bits binary")
        .collect()
    )
    return _combine_filters(
        {
            lang: bitsets[lang]
            for lang in sorted(bitsets, key=lambda x: (-totals[x], x))
        },
        n_cells,
    )


def save_filters(spark: SparkSession, path: str, filters: LanguageFilters) -> None:
    languages = np.array(filters.languages, str)
    save_arrays(
        spark,
        path,
        languages=languages,
        cells=filters.cells,
        rates=filters.false_positive_rates,
    )


def load_filters(spark: SparkSession, path: str) -> LanguageFilters:
    arrays = load_arrays(spark, path)
    return LanguageFilters(
        tuple(arrays["languages"].tolist()), arrays["cells"], arrays["rates"]
    )


def identify_languages(
    documents: DataFrame,
    filters: LanguageFilters,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `language` and a `score` from 0 to 1 for each row, based only on its full text.

    The score is the fraction of the text's n-grams that are typical of the language. Null texts and texts without
    letters get `und` with score 0, as do all texts if the filters contain no languages. Ties go to the language with
    the most training text. Duplicate rows and null ids are passed through, and empty input returns no rows.
    """
    return _with_language_prediction(
        documents, as_long_id(id_col).alias("doc_id"), filters, text_col
    ).select("doc_id", "guess.*")


def filter_by_language(
    documents: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.2,
    languages: Iterable[str] | None = None,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows classified as one of `languages` (default: any trained language) with at least `min_score`.

    Texts without letters are always dropped. If the filters contain no languages, all other rows are kept.
    """
    candidates = documents.filter(_has_letter(as_valid_utf8(text_col)))
    if not filters.languages:
        return candidates
    predictions = _with_language_prediction(
        candidates, F.struct("*").alias("row"), filters, text_col
    )
    is_target_language = F.col("guess.language").isin(
        *(filters.languages if languages is None else languages)
    )
    return predictions.filter(
        is_target_language & (F.col("guess.score") >= min_score)
    ).select("row.*")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _with_language_prediction(
    documents: DataFrame, passthrough: Column, filters: LanguageFilters, text_col: str
) -> DataFrame:
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        languages, scores = zip(
            *(filters.predict(batch["text"].to_pylist()) for batch in batches)
        )
        columns = [
            pa.array(np.concatenate(languages), pa.string()),
            np.concatenate(scores),
        ]
        return pa.StructArray.from_arrays(columns, ["language", "score"])

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it in both a filter and the projection.
    predict_udf = F.arrow_udf(
        predict, "language string, score double"
    ).asNondeterministic()
    limit_arrow_batches(documents.sparkSession)
    return documents.select(
        passthrough, predict_udf(as_valid_utf8(text_col)).alias("guess")
    )


def _combine_filters(bitsets: dict[str, bytes], n_cells: int) -> LanguageFilters:
    cells = np.zeros((n_cells, (len(bitsets) + 7) // 8), np.uint8)
    fill_ratios = []
    for lang_index, packed in enumerate(bitsets.values()):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        cells[:, lang_index // 8] |= bits << (lang_index % 8)
        fill_ratios.append(min(bits.mean(), 1 - 1 / n_cells))
    return LanguageFilters(
        tuple(bitsets), cells, np.array(fill_ratios) ** len(_PROBE_SHIFTS)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            partial_counts = [
                np.unique(ngrams[is_ngram].view(np.int64), return_counts=True)
                for _, _, symbols in _iter_symbol_blocks(texts)
                for ngrams, is_ngram in _hash_ngrams(symbols)
            ]
            counts = pa.table(
                [np.concatenate(column) for column in zip(*partial_counts)],
                ["ngram", "n"],
            )
            for sums in (
                counts.group_by("ngram", use_threads=False)
                .aggregate([("n", "sum")])
                .to_batches()
            ):
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(sums)),
                        "ngram": sums["ngram"],
                        "n": sums["n_sum"],
                    }
                )


def _iter_symbol_blocks(
    texts: Sequence[str],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Pack text chunks into CPU-cache-sized blocks, yielding the chunks' text indices, start offsets and symbols.

    Chunks are padded with word boundaries to a multiple of eight, so each is byte-aligned in a packed bit array.
    """
    text_indices, chunks, n_chars = [], [], 0
    for text_index, text in enumerate(texts):
        for chunk in _split_at_word_boundaries(text):
            text_indices.append(text_index)
            chunks.append(f" {chunk}".ljust((len(chunk) + 9) // 8 * 8))
            n_chars += len(chunks[-1])
            if n_chars >= _CHARS_PER_BLOCK:
                yield text_indices, lengths_to_offsets(list(map(len, chunks)))[
                    :-1
                ], _encode_symbols("".join(chunks))
                text_indices, chunks, n_chars = [], [], 0
    if chunks:
        yield text_indices, lengths_to_offsets(list(map(len, chunks)))[
            :-1
        ], _encode_symbols("".join(chunks))


def _split_at_word_boundaries(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > _CHARS_PER_BLOCK:
        stop = (
            text.rfind(" ", start, start + _CHARS_PER_BLOCK) + 1
            or start + _CHARS_PER_BLOCK
        )
        yield text[start:stop]
        start = stop
    yield text[start:]


def _encode_symbols(text: str) -> np.ndarray:
    """Hash each lowercased letter or combining mark, and encode any other character as 0 (a word boundary)."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lookup = np.zeros(code_points.max() + 1, np.uint64)
    lookup[code_points] = 1
    present = np.flatnonzero(lookup)
    letters = [
        ord(char.lower()[0]) * (unicodedata.category(char)[0] in "LM")
        for char in map(chr, present.tolist())
    ]
    lookup[present] = splitmix64(np.array(letters, np.uint64))
    return lookup.take(code_points)


def _hash_ngrams(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per order, the n-gram hash at each position and a mask of those within one word and its boundaries."""
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(MAX_ORDER, np.uint64)])
    in_word = padded != 0
    hashes = symbols * _HASH_MULTIPLIER
    is_ngram = in_word[:size]
    yield hashes, is_ngram
    for offset in range(1, MAX_ORDER):
        hashes = (
            hashes + padded[offset : offset + size] + np.uint64(offset)
        ) * _HASH_MULTIPLIER
        is_ngram = (
            is_ngram | in_word[1 : 1 + size]
            if offset == 1
            else is_ngram & in_word[offset - 1 : offset - 1 + size]
        )
        yield hashes, is_ngram


def _probe_positions(ngrams: np.ndarray, n_cells: int) -> list[np.ndarray]:
    return [
        ((ngrams >> np.uint64(shift)) & np.uint64(n_cells - 1)).view(np.int64)
        for shift in _PROBE_SHIFTS
    ]


def _popcounts(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        np.bitwise_count(np.packbits(flags)), starts // 8, dtype=np.int64
    )
