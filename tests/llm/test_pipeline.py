"""Test that each pipeline stage removes only the intended content and that all jobs handle empty tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tillhouse.llm import queries
from tillhouse.llm.frames import store

QUERIES = [
    query
    for query in vars(queries).values()
    if getattr(query, "__module__", None) == queries.__name__
]


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    passage = generate_text(500, 60)
    question = generate_text(501, 20)
    rows = [(i, generate_text(i, 40 + 9 * i)) for i in range(40)]
    # Synthetic low-quality documents.
    rows += [(i, "BUY $$$ NOW!!! " * i) for i in range(40, 50)]
    rows += [
        (50, rows[1][1]),
        (51, rows[39][1] + " more"),
        (54, f"{generate_text(54, 90)} {question}"),
        *make_edge_case_rows(),
    ]
    rows += [(i, f"{generate_text(i, 90)} end{i}\n{passage}") for i in (52, 53)]
    labels_df = create_df(
        spark, "doc_id long, quality int", [(i, int(i < 40)) for i in range(0, 50, 2)]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    create_df(spark, "item_id long, text string", [(1, question)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    input_dtypes, remaining_ids, removed_by_stage = docs_df.dtypes, set(range(55)), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_dtypes
        output_rows = docs_df.collect()
        removed_by_stage.append(remaining_ids - {row.doc_id for row in output_rows})
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [set(range(40, 50)), {50, 51}, set(), {54}]
    texts_by_id = {
        row.doc_id: row.text for row in output_rows if row.doc_id in remaining_ids
    }
    assert texts_by_id == dict(rows[:40]) | {
        i: f"{generate_text(i, 90)} end{i}" for i in (52, 53)
    }
    assert all(
        row.n_chars == len(row.text) for row in output_rows if row.text is not None
    )
    assert all(row[name] == name for row in output_rows for name in CONFLICTING_COLUMNS)

    packed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert sum(row.piece == 0 for row in packed_rows) == len(output_rows)
    assert all(len(row.ids) == 4 * row.length for row in packed_rows)


def test_cli_writes_densely_packed_sequences(spark, small_data, tmp_path):
    corpus_pipeline.main([small_data, str(tmp_path / "sequences")])
    lengths = [
        len(ids) // 4
        for ids in pq.read_table(tmp_path / "sequences")["ids"].to_pylist()
    ]
    assert max(lengths) == 2048 and sum(lengths) > 0.97 * 2048 * len(lengths)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_produce_empty_results(spark, small_data, tmp_path, query):
    for table in ("documents", "labels", "benchmark", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{small_data}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
