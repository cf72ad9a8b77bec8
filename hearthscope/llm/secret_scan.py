"""Secret detection in text. High-recall patterns find candidates, and a random forest filters out false positives."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscope.llm.arrays import split_batches
from hearthscope.llm.frames import (
    bounded_sample,
    as_long_id,
    map_batches,
    as_valid_utf8,
)
from hearthscope.llm.secret_candidates import (
    MAX_WORD_LETTERS,
    MIN_WORD_LETTERS,
    Candidate,
    Featurizer,
    extract_candidates,
)
from hearthscope.sources.filesystem import FileSystem
from hearthscope.sources.workspace import materialize_as_table

_FEATURE_INPUT_COLUMNS = ("kind", "value", "path", "before", "after")
_FINDINGS_SCHEMA = "doc_id long, path string, start long, kind string, value string, before string, after string"
_FINDINGS_PER_BATCH = 4096
_DICTIONARY_WORD_PATTERN = rf"(?U)\b\p{{L}}{{{MIN_WORD_LETTERS},{MAX_WORD_LETTERS}}}\b"


@dataclass(frozen=True)
class SecretClassifier:
    """A trained random forest and the dictionary used to compute its coverage feature."""

    forest: RandomForestClassificationModel
    dictionary: tuple[str, ...]

    def save(self, spark: SparkSession, path: str) -> None:
        self.forest.save(f"{path}/forest")
        FileSystem(spark, path).create_text(
            f"{path}/dictionary.json", json.dumps(self.dictionary)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretClassifier:
        dictionary = json.loads(
            FileSystem(spark, path).read_text(f"{path}/dictionary.json")
        )
        return cls(
            RandomForestClassificationModel.load(f"{path}/forest"), tuple(dictionary)
        )


def find_candidates(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Return all candidates for labelling, as `doc_id`, `path`, `start`, `kind`, `value`, `before` and `after`."""
    return map_batches(
        _texts(documents, id_col, text_col, path_col),
        _extract_findings,
        _FINDINGS_SCHEMA,
    )


def train_classifier(
    findings: DataFrame,
    *,
    label_col: str = "is_secret",
    max_findings: int = 20_000,
    dictionary_words: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 12,
    seed: int = 0,
) -> SecretClassifier:
    """Train a random forest on up to `max_findings` distinct `find_candidates` rows per label, sampled by hash.

    The dictionary holds the most frequent context words in the sample. Unlabelled rows are dropped, and other nulls
    are treated as empty strings. Both classes must be present. Training is deterministic for the same input rows.
    """
    label = F.col(label_col).cast("boolean").cast("double").alias("label")
    labelled = findings.select(
        *(as_valid_utf8(name).alias(name) for name in _FEATURE_INPUT_COLUMNS), label
    ).dropna(subset="label")
    sample = materialize_as_table(bounded_sample(labelled, max_findings, per="label"))
    if sample.select("label").distinct().count() < 2:
        raise ValueError("training needs both secrets and false positives")

    context = F.lower(F.concat_ws(" ", "before", "after"))
    word = F.explode(F.regexp_extract_all(context, F.lit(_DICTIONARY_WORD_PATTERN), 0))
    word_counts = (
        sample.select(word.alias("word"))
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
    )
    dictionary = tuple(row.word for row in word_counts.take(dictionary_words))

    # Bagging samples by row position, so sort the bounded sample in a single partition for reproducibility.
    train_df = sample.coalesce(1).sortWithinPartitions(*sample.columns)
    featurize = partial(_with_features, dictionary=dictionary)
    train_df = map_batches(
        train_df, featurize, f"{sample.schema.toDDL()}, features array<double>"
    )
    estimator = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    train_df = train_df.select(
        array_to_vector("features").alias("features"), "label"
    ).cache()
    try:
        return SecretClassifier(estimator.fit(train_df), dictionary)
    finally:
        train_df.unpersist()


def scan_secrets(
    documents: DataFrame,
    classifier: SecretClassifier,
    min_score: float = 0.5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Return one row per secret: `doc_id`, `path`, `start` and `length` (in code points), `kind`, `value` and `score`.

    The score is the predicted probability, from 0 to 1; a `min_score` of 0 returns every candidate. Texts are scanned
    in full in a single pass with no shuffle, and findings never overlap. Null or empty texts produce no findings, null
    paths are treated as empty and null ids are preserved. Duplicate rows produce duplicate findings, and empty input
    returns no rows.
    """
    dictionary = classifier.dictionary
    candidates = map_batches(
        _texts(documents, id_col, text_col, path_col),
        lambda batches: _with_features(_extract_findings(batches), dictionary),
        f"{_FINDINGS_SCHEMA}, features array<double>",
    )
    predictions = classifier.forest.transform(
        candidates.withColumn("features", array_to_vector("features"))
    )
    length = F.length("value").cast("long").alias("length")
    score = vector_to_array("probability")[1].alias("score")
    scored = predictions.select(
        "doc_id", "path", "start", length, "kind", "value", score
    )
    return scored.filter(F.col("score") >= min_score)


def _texts(
    documents: DataFrame, id_col: str, text_col: str, path_col: str
) -> DataFrame:
    return documents.select(
        as_long_id(id_col).alias("doc_id"),
        as_valid_utf8(path_col).alias("path"),
        as_valid_utf8(text_col).alias("text"),
    )


def _extract_findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        candidates = extract_candidates(batch["text"])
        while chunk := list(islice(candidates, _FINDINGS_PER_BATCH)):
            columns = {
                name: pa.array(values)
                for name, values in zip(Candidate._fields, zip(*chunk))
            }
            row_indices = columns.pop("row")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "path": batch["path"].take(row_indices),
                    **columns,
                }
            )


def _with_features(
    batches: Iterator[pa.RecordBatch], dictionary: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    featurizer = Featurizer(dictionary)
    for batch in batches:
        findings = batch.select(_FEATURE_INPUT_COLUMNS).to_pylist()
        features = [
            list(map(float, featurizer.features(**finding))) for finding in findings
        ]
        yield batch.append_column(
            "features", pa.array(features, pa.list_(pa.float64()))
        )
