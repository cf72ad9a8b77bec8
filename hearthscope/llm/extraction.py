"""Main text extraction from web pages with a bidirectional LSTM block labeller (after Leonhardt et al., WWW 2020)."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscope.llm.arrays import lengths_to_offsets, split_batches
from hearthscope.llm.bilstm import BiLstm, Example
from hearthscope.llm.frames import (
    bounded_sample,
    as_long_id,
    map_batches,
    as_valid_utf8,
)
from hearthscope.llm.html_blocks import (
    N_FEATURES,
    PART_NAMES,
    Block,
    vectorize_blocks,
    extract_leaf_blocks,
    path_bits,
)
from hearthscope.llm.layouts import SyntheticPageGenerator
from hearthscope.llm.models import load_arrays, save_arrays

_BLOCKS_PER_BATCH = 2048
_TRAINING_WINDOW = 80
_BOILERPLATE_MASK = path_bits(*(part for part in PART_NAMES if part != "content"))


def train_labeller(
    pages: DataFrame,
    *,
    html_col: str = "html",
    main_text_col: str | None = None,
    max_pages: int = 300,
    max_page_bytes: int = 1 << 18,
    n_layouts: int = 2500,
    epochs: int = 6,
    seed: int = 0,
) -> BiLstm:
    """Train the labeller on at most `max_pages` distinct pages of up to `max_page_bytes`, sampled by hash.

    Block labels come from `main_text_col` where available. Other pages are used only if their markup contains an
    article or main element. The sampled text is also used to generate `n_layouts` synthetic pages, which are enough to
    train a usable labeller if the input is empty. Training is deterministic for the same input rows.
    """
    main_text_expr = as_valid_utf8(main_text_col) if main_text_col else F.lit("")
    candidates = pages.select(
        as_valid_utf8(html_col).alias("html"), main_text_expr.alias("main_text")
    )
    candidates = candidates.filter(
        F.greatest(F.octet_length("html"), F.octet_length("main_text"))
        <= max_page_bytes
    )
    rng = random.Random(seed)
    examples, source_texts = [], []
    for page, main_text in sorted(bounded_sample(candidates, max_pages).collect()):
        blocks = extract_leaf_blocks(page)
        labels = (
            _labels_from_text(blocks, main_text)
            if main_text
            else _labels_from_markup(blocks)
        )
        if any(labels):
            start = rng.randint(0, max(0, len(blocks) - _TRAINING_WINDOW))
            blocks, labels = (
                blocks[start : start + _TRAINING_WINDOW],
                labels[start : start + _TRAINING_WINDOW],
            )
            examples.append(_build_example(blocks, labels))
            source_texts += [block.text for block in compress(blocks, labels)]
    generator = SyntheticPageGenerator(source_texts, seed)
    examples += [
        _build_example(*page)
        for page in (generator.labelled_page() for _ in range(n_layouts))
        if page[0]
    ]
    if not examples:
        raise ValueError("no page is labelled, and no layouts are asked for")
    labeller = BiLstm(N_FEATURES, seed=seed)
    labeller.fit(examples, epochs, seed=seed)
    return labeller


def save_labeller(spark: SparkSession, path: str, labeller: BiLstm) -> None:
    save_arrays(spark, path, **labeller.weights)


def load_labeller(spark: SparkSession, path: str) -> BiLstm:
    labeller = BiLstm(N_FEATURES)
    labeller.weights = load_arrays(spark, path)
    return labeller


def extract_main_text(
    pages: DataFrame,
    labeller: BiLstm,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return `page_id`, `url`, the main `text`, `n_blocks` and `n_main_blocks` for each input row.

    All blocks of a page are classified, without truncation. Main text blocks are joined in page order by one space,
    with character references decoded and whitespace collapsed. A null or empty page, or one without main text, yields
    an empty string. Duplicate rows, null ids and null URLs are passed through, and empty input returns no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", 1 << 20):
            all_blocks = [
                extract_leaf_blocks(page) for page in batch["html"].to_pylist()
            ]
            main_blocks = predict_main_blocks(all_blocks, labeller)
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": [
                        " ".join(block.text for block in blocks)
                        for blocks in main_blocks
                    ],
                    "n_blocks": list(map(len, all_blocks)),
                    "n_main_blocks": list(map(len, main_blocks)),
                }
            )

    input_df = pages.select(
        as_long_id(id_col).alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        as_valid_utf8(html_col).alias("html"),
    )
    return map_batches(
        input_df,
        extract,
        "page_id long, url string, text string, n_blocks long, n_main_blocks long",
    )


def predict_main_blocks(
    pages: Sequence[Sequence[Block]], labeller: BiLstm
) -> list[list[Block]]:
    """Return the blocks of each page that the labeller classifies as main text."""
    blocks = [block for page in pages for block in page]
    if not blocks:
        return [[] for _ in pages]
    starts = range(0, len(blocks), _BLOCKS_PER_BATCH)
    embeddings = np.vstack(
        [
            labeller.embed(vectorize_blocks(blocks[start : start + _BLOCKS_PER_BATCH]))
            for start in starts
        ]
    )
    lengths = list(map(len, pages))
    is_main = (labeller.logits(embeddings, lengths) > 0).tolist()
    return [
        list(compress(blocks[start:stop], is_main[start:stop]))
        for start, stop in pairwise(lengths_to_offsets(lengths))
    ]


def _build_example(blocks: Sequence[Block], labels: Sequence[bool]) -> Example:
    return vectorize_blocks(blocks).astype(np.float16), np.array(labels)


def _labels_from_text(blocks: Sequence[Block], main_text: str) -> list[bool]:
    """Label blocks by matching them in order against `main_text`, falling back to markup if it isn't fully matched."""
    target_text = " ".join(main_text.split()) + " "
    position = 0
    labels = []
    for block in blocks:
        labels.append(
            block.linked_share < 1
            and target_text.startswith(block.text + " ", position)
        )
        position += (len(block.text) + 1) * labels[-1]
    return labels if position == len(target_text) else _labels_from_markup(blocks)


def _labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Label non-boilerplate blocks inside an article element as main text, falling back to a main element."""

    def is_content(block: Block) -> bool:
        is_headline = block.inner_path & path_bits("<h1>", "<h2>")
        return (
            not block.path
            & _BOILERPLATE_MASK
            & ~(path_bits("header") if is_headline else 0)
        )

    in_article = [
        bool(block.path & path_bits("<article>")) and is_content(block)
        for block in blocks
    ]
    if any(in_article):
        return in_article
    return [
        bool(block.path & path_bits("<main>")) and is_content(block) for block in blocks
    ]
