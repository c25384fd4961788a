"""Test that the ranker fits pairwise preferences and that its threshold correctly classifies held-out documents."""

import zlib

import numpy as np

from tests.builders import create_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tillhouse.llm.quality import Ranker, score_quality
from tillhouse.llm.queries import quality_scores

# Every fourth document is synthetic low-quality text: all caps and padded with symbols.
ROWS = [
    (
        i,
        (
            generate_text(i, 40 + i)
            if i % 4
            else generate_text(i, 60).upper().replace(" ", " $$$ ")
        ),
    )
    for i in range(120)
]


def labels(spark, rows):
    return create_df(
        spark, "doc_id long, quality int, score int", [(*row, 0) for row in rows]
    )


def test_ranker_recovers_true_scores_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (500, 3))
    true_scores = 4 * features[:, 0] - 6 * np.abs(features[:, 1])
    left, right = rng.integers(500, size=(2, 5000))
    left_wins = rng.logistic(size=5000) < true_scores[left] - true_scores[right]
    ranker = Ranker.fit(
        features, np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert np.corrcoef(ranker.strengths(features), true_scores)[0, 1] > 0.98


def test_handles_edge_case_documents_and_labels(spark, as_if_large):
    label_rows = [(i, int(i % 4 > 0)) for i in range(60)] + [
        (1, 1),
        (61, None),
        (None, 0),
        (62, 0),
        (62, 1),
        (7777, 0),
    ]
    scored_rows = score_quality(
        documents(spark, ROWS + make_edge_case_rows()),
        labels(spark, label_rows),
        max_examples=30,
    ).collect()
    assert len(scored_rows) == len(ROWS + make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if not row.keep} & set(range(120)) == set(
        range(0, 120, 4)
    )
    assert len({row.score for row in scored_rows if row.doc_id == 906}) == 1


def test_rejects_requested_fraction_of_documents(spark):
    labels_df = labels(spark, [(i, int(i % 4 > 0)) for i in range(60)])
    assert score_quality(documents(spark, ROWS), labels_df, reject_share=0.1).filter(
        "NOT keep"
    ).count() in (11, 12)


def test_keeps_all_documents_without_preference_pairs(spark):
    assert score_quality(documents(spark, ROWS), labels(spark, [(0, 0)])).filter(
        "keep"
    ).count() == len(ROWS)


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    true_labels = dict(read_sample_rows(medium_data, "labels", "doc_id", "quality"))
    scored_rows = sorted(quality_scores(spark, medium_data).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.97
    )

    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    flipped_labels = [
        (doc_id, quality ^ scored_rows[doc_id].held_out)
        for doc_id, quality in true_labels.items()
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == scored_rows
