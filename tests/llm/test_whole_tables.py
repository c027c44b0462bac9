"""End-to-end tests for the LLM queries and the corpus pipeline."""

import html
import random
import re

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardloom.llm import queries
from cardloom.sql_specs import get_sql_spec
from cardloom.workspace import materialize
from tests.helpers import create_arrow_table, assert_rows_equal, to_multiset
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    padded,
    generate_text,
)

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
QUERIES = [
    queries.quality_scores,
    queries.source_mix,
    queries.embedding_components,
    queries.shared_lines_removed,
    queries.benchmark_leaks,
    queries.hilbert_shards,
    queries.simhash_components,
    queries.page_texts,
    queries.token_digests,
    queries.toxicity_scores,
    queries.document_token_counts,
    corpus_pipeline.run,
]


def write_tables(data_dir, **rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_shared_line_removal_matches_sql_spec(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.execute(get_sql_spec(queries.shared_lines_removed)).fetchall()
    assert any(row[2] for row in expected)
    assert_rows_equal(queries.shared_lines_removed(spark, str(data_dir)), expected)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 30)
    clean = [(n, generate_text(rng, 80), "en", "ab"[n % 4 == 0]) for n in range(100)]
    # Use a made-up word in place of real toxic language.
    toxic = [
        (200 + n, " grobnik ".join(generate_text(rng, 20) for _ in range(4)))
        for n in range(30)
    ]
    duplicates = [(300, clean[0][1]), (301, clean[1][1].replace(" ", "  ")), clean[2]]
    contaminated = [(400, f"{generate_text(rng, 50)} {benchmark_text}")]
    edge_cases = edge_case_documents()
    blank_or_duplicate = [edge_cases[1], edge_cases[2], edge_cases[7]]
    labels = [(row[0], 1, int(row in toxic)) for row in clean + toxic]
    rows = padded(clean + toxic + duplicates + contaminated + edge_cases)
    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = to_multiset(rows)
    *filter_stages, (_, mix_stage), (_, write_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped in zip(
        filter_stages, [toxic, duplicates + blank_or_duplicate, contaminated]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected = expected - to_multiset(padded(dropped))
        assert to_multiset(docs_df.collect()) == expected
    mixed_df = materialize(mix_stage(spark, docs_df, data_dir))
    sample_counts = to_multiset(mixed_df.collect())
    assert set(sample_counts) <= set(expected) and max(sample_counts.values()) == 3
    written_df = write_stage(spark, mixed_df, data_dir)
    assert_rows_equal(written_df.select("doc_id"), mixed_df.select("doc_id").collect())
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir).drop("start"),
        written_df.drop("start").collect(),
    )
