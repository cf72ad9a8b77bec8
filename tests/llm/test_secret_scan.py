"""Tests for secret scanning. All credentials are randomly generated test data and grant no access."""

import random
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthscope.llm.secret_candidates import extract_candidates
from hearthscope.llm.secret_scan import (
    SecretClassifier,
    find_candidates,
    scan_secrets,
    train_classifier,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_sorted

WORDS = "river morning council field friday window garden letter bridge winter market orange".split()


def generate_random_token(rng, length=32):
    return "".join(rng.choices(string.ascii_letters + string.digits, k=length))


def planted(number):
    """Build a document row with a secret (even numbers) or a false positive differing in one feature group (odd)."""
    rng = random.Random(number)
    name = "token"
    value = generate_random_token(rng)
    path = "deploy/prod.env"
    variant = number % 10
    if variant == 1:
        name = "commit"
    elif variant == 3:
        path = "tests/fixtures.py"
    elif variant == 5:
        value = "".join(rng.choices(WORDS, k=8))[:32]
    elif variant == 7:
        value = "".join(sorted(value))
    elif variant == 9:
        value = value[:7]
    return (
        number,
        f'{" ".join(rng.choices(WORDS, k=9))} {name} = "{value}" {rng.choice(WORDS)}',
        None,
        path,
    )


@pytest.fixture(scope="module")
def findings(spark):
    candidates_df = find_candidates(documents(spark, map(planted, range(600))))
    return candidates_df.withColumn(
        "is_secret", F.when(F.col("doc_id") > 9, F.col("doc_id") % 2 == 0)
    )


@pytest.fixture(scope="module")
def classifier(findings):
    return train_classifier(findings, n_trees=20)


def test_each_secret_pattern_matches_once_with_exact_span():
    rng = random.Random(0)
    secrets_by_kind = {
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{generate_random_token(rng, 64)}\n-----END RSA PRIVATE KEY-----",
        "issued_token": f"ghp_{generate_random_token(rng, 36)}",
        "url_password": generate_random_token(rng, 9),
        "assigned_value": generate_random_token(rng),
        "opaque_string": generate_random_token(rng),
    }
    text = "é😀 {}. token={} at db://me:{}@example.com, API_KEY: '{}' and {}".format(
        *secrets_by_kind.values()
    )
    actual = [
        (candidate.kind, candidate.value, candidate.start)
        for candidate in extract_candidates(pa.array(["nothing here", text]))
    ]
    assert actual == [
        (kind, value, text.index(value)) for kind, value in secrets_by_kind.items()
    ]


def test_classifier_filters_each_false_positive_type_on_unseen_documents(
    spark, classifier
):
    unseen_df = documents(spark, map(planted, range(1000, 1400)))
    assert scan_secrets(unseen_df, classifier, min_score=0).count() == 400
    flagged_ids = {row.doc_id for row in scan_secrets(unseen_df, classifier).collect()}
    assert len(flagged_ids ^ set(range(1000, 1400, 2))) <= 2


def test_edge_case_rows_are_scanned_without_truncation(spark, classifier):
    _, text, _, path = planted(2000)
    filler = "plain words " * 500_000
    rows = [
        *((n, edge_case, None, None) for n, edge_case in enumerate(EDGE_CASE_TEXTS)),
        (50, filler + text, None, path),
    ]
    rows += [(None, text, None, path)] * 2 + [(51, "a" * 1_000_000, None, None)]
    start = text.index('"') + 1
    result_df = scan_secrets(documents(spark, rows), classifier).select(
        "doc_id", "start", "length"
    )
    assert collect_sorted(result_df) == collect_sorted(
        [(50, len(filler) + start, 32), (None, start, 32), (None, start, 32)]
    )
    assert scan_secrets(documents(spark, []), classifier).collect() == []


def test_retrained_and_reloaded_classifier_gives_same_predictions(
    spark, findings, classifier, tmp_path
):
    train_classifier(findings.repartition(5), n_trees=20).save(spark, str(tmp_path))
    unseen_df = documents(spark, map(planted, range(1000, 1050)))
    reloaded = SecretClassifier.load(spark, str(tmp_path))
    assert collect_sorted(scan_secrets(unseen_df, reloaded, 0)) == collect_sorted(
        scan_secrets(unseen_df, classifier, 0)
    )


def test_training_requires_both_labels(findings):
    with pytest.raises(ValueError, match="both"):
        train_classifier(findings.filter("is_secret"))
