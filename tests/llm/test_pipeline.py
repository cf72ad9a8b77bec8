"""Tests for the corpus pipeline stages run in sequence, and for the named queries on the sample tables."""

import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from hearthscope.equivalents import build_equivalent_sql
from hearthscope.llm import queries
from hearthscope.sources.workspace import materialize_as_table
from tests.llm.corpora import documents, collect_sorted, generate_text


def test_each_stage_transforms_rows_and_preserves_schema(spark):
    clean_rows = [
        (n, generate_text(n, 150, language), language, f"s{n % 3}")
        for n, language in enumerate(["ka", "ou"] * 30)
    ]
    long_text = generate_text(500, 9000)
    clean_rows += [
        (100, long_text, "ka", None),
        (None, generate_text(501, 50), None, "s0"),
    ]
    rejected_rows = [
        (200, None, "ka", "s0"),
        (201, "", None, None),
        (202, "12 34", "ou", "s1"),
        (203, "語", None, "s1"),
    ]
    exact_duplicates = [clean_rows[0], (-1, *clean_rows[1][1:])]
    near_duplicates = [
        (300, long_text + " ka", "ka", "s2"),
        (301, clean_rows[2][1].upper(), "ka", "s2"),
    ]

    docs_df = input_df = documents(
        spark, clean_rows + rejected_rows + exact_duplicates + near_duplicates
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_table(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(collect_sorted(row[:4] for row in docs_df.collect()))
    assert stage_outputs[:3] == [
        collect_sorted(clean_rows + exact_duplicates + near_duplicates),
        collect_sorted(clean_rows + near_duplicates),
        collect_sorted(clean_rows),
    ]

    row_counts = Counter(stage_outputs[3])
    assert set(row_counts) <= set(clean_rows) and max(row_counts.values()) == 2
    for source, target in {
        "s0": 6100,
        "s1": 5243.75,
        "s2": 2621.875,
        None: 13109.375,
    }.items():
        word_counts = [
            len(row[1].split()) for row in stage_outputs[3] if row[3] == source
        ]
        assert abs(sum(word_counts) - target) <= max(word_counts) / 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        row[0] for row in stage_outputs[3]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.nearest_embeddings, queries.archived_pages],
)
def test_query_matches_equivalent_sql(spark, sample_data, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        connection.read_parquet(
            str(sample_data / f"sf0.01/{table}.parquet")
        ).create_view(table)
    expected = connection.sql(build_equivalent_sql(query.__name__))
    actual = query(spark, str(sample_data / "sf0.01"))
    assert actual.columns == expected.columns
    assert collect_sorted(actual) == collect_sorted(expected.fetchall())


def test_language_detection_is_accurate_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    labelled_df = queries.read_table(spark, data_dir, "documents")
    rows = (
        queries.document_languages(spark, data_dir)
        .join(labelled_df, "doc_id")
        .collect()
    )
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % row.doc_id) % 5 == 0 for row in rows
    ]
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_source_mix_uses_no_python_udfs(spark, sample_data):
    mix_df = queries.source_mix(spark, str(sample_data / "sf0.001"))
    plan = mix_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
    sampled_size, total_size = mix_df.groupBy().sum("taken", "size").first()
    assert sampled_size == pytest.approx(1.5 * total_size, rel=0.02)
