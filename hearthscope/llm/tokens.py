"""Full-document tokenization using any vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hearthscope.llm.arrays import lengths_to_offsets, split_batches
from hearthscope.llm.frames import map_batches

DEFAULT_VOCABULARY_FILE = "word_bpe_49k.json"

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 200
_TRAILING_PUNCTUATION = '.,;:!?#$%&*)]"'
# Latin, Greek and Cyrillic letters that normalization doesn't decompose into a base letter and a combining mark.
_STABLE_LETTERS_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# Synthetic text used to check that word-by-word tokenization matches full-text tokenization.
_PROBE_TEXT = (
    " It's  a\tPROBE, naïve...\n\n(of 42 words)!? x's \"y\" é* Σας; z#$%& a1. "
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition. It is broadcast to executors, so only the driver needs the file."""

    definition: str = field(repr=False)
    size: int

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to `$TOKENIZER_DIR/word_bpe_49k.json`."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        ).read_text(encoding="utf-8")
        return cls(definition, Tokenizer.from_str(definition).get_vocab_size())


def map_token_ids(
    texts: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    to_record_batch: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and call `to_record_batch` with each batch, its flat ids and offsets."""
    # Python workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    worker_state = texts.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    end_token = np.array([end_id], np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            if "encoder" not in worker_state.value:
                worker_state.value["encoder"] = Encoder(
                    worker_state.value["definition"]
                )
            encoded = worker_state.value["encoder"].encode(batch["text"])
            ids, lengths = (
                encoded.flatten().to_numpy(),
                encoded.value_lengths().to_numpy(),
            )
            chunks = [
                chunk
                for start, stop in pairwise(lengths_to_offsets(lengths).tolist())
                for chunk in (ids[start:stop], end_token)
            ]
            yield to_record_batch(
                batch, np.concatenate(chunks), lengths_to_offsets(lengths + 1)
            )

    return map_batches(texts, encode, schema)


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    A vocabulary that uses an end-of-word suffix and discards whitespace encodes words independently. In that case each
    distinct word is tokenized once and cached, which is several times faster. Otherwise, texts are tokenized in full.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism because each Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        self._by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            token_to_id = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in token_to_id.items()
                    if token.endswith(suffix)
                ]
            ] = True
            probe = pa.array([_PROBE_TEXT], pa.large_string())
            self._by_word = self._encode_by_word(probe).equals(self._encode_each(probe))

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        texts = texts.cast(pa.large_string())
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_each(texts)
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        return pa.array(
            [ids for batch in _iter_text_batches(texts) for ids in self._ids(batch)],
            _TOKEN_IDS_TYPE,
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.LargeListArray:
        words = pc.ascii_split_whitespace(texts)
        return _encode_and_concat(
            words.flatten(),
            lengths_to_offsets(words.value_lengths().to_numpy()),
            self._encode_words,
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words and their trailing punctuation separately, so `end`, `end.` and `end,` share a cache entry."""
        stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        can_split = pc.match_substring_regex(stems, _STABLE_LETTERS_PATTERN)
        prefix_lengths = pc.if_else(
            can_split, pc.binary_length(stems), pc.binary_length(words)
        ).to_numpy()
        _, offsets, data_buffer = words.buffers()
        split_offsets = np.repeat(
            np.frombuffer(offsets, np.int64, len(words) + 1, 8 * words.offset), 2
        )[:-1]
        split_offsets[1::2] += prefix_lengths
        segments = pa.LargeStringArray.from_buffers(
            2 * len(words), pa.py_buffer(split_offsets), data_buffer
        )
        return _encode_and_concat(
            segments, np.arange(0, len(split_offsets), 2), self._recall
        )

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        # Arrow rebuilds a hash table from the second argument on every call, so pass the smaller array there.
        match_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_misses = np.flatnonzero((cache_indices < 0) & is_alpha)
        other_misses = np.flatnonzero((cache_indices < 0) & ~is_alpha)
        misses = np.concatenate([alpha_misses, other_misses])
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._known_ids,
                self._encode_letters(words.take(alpha_misses)),
                self._encode_each(words.take(other_misses)),
            ]
        )
        # Frequent words appear early, so freezing the cache once it is full has little effect on the hit rate.
        if (
            len(self._known_words) < _REMEMBERED_WORDS
            and self._known_ids.nbytes < 32 * _REMEMBERED_WORDS
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_letters(self, words: pa.Array) -> pa.LargeListArray:
        """Encode alphabetic words in bulk, then split the ids at end-of-word tokens, since each word has only one."""
        ids = np.fromiter(
            chain.from_iterable(
                self._ids([" ".join(batch)])[0] for batch in _iter_text_batches(words)
            ),
            np.uint32,
        )
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return pa.LargeListArray.from_arrays(np.concatenate([[0], end_offsets]), ids)


def serialize_token_ids(
    ids: np.ndarray, offsets: np.ndarray, id_bytes: int
) -> pa.Array:
    """Serialize each slice of `ids` between `offsets` as little-endian unsigned integers of `id_bytes` bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * id_bytes),
        pa.py_buffer(ids.astype(f"<u{id_bytes}", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    strings = texts.to_numpy(zero_copy_only=False)
    return (
        strings[start : start + _WORDS_PER_CALL].tolist()
        for start in range(0, len(strings), _WORDS_PER_CALL)
    )


def _encode_and_concat(
    segments: pa.Array,
    offsets: np.ndarray,
    encode: Callable[[pa.Array], pa.LargeListArray],
) -> pa.LargeListArray:
    """Encode each distinct segment once, then concatenate the ids of the segments between consecutive `offsets`."""
    dict_encoded = segments.dictionary_encode()
    ids = (
        encode(dict_encoded.dictionary).take(dict_encoded.indices)
        if len(segments)
        else pa.array([], _TOKEN_IDS_TYPE)
    )
    return pa.LargeListArray.from_arrays(ids.offsets.take(offsets), ids.values)
