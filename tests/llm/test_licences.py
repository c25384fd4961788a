"""Test that the rare-word index finds all brute-force licence matches as well as reworded notices."""

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    split_normalized_words,
    generate_text,
    read_sample_rows,
)
from tillhouse.llm.licence_notices import NOTICES
from tillhouse.llm.licences import Template, scan_licences
from tillhouse.llm.queries import licence_mentions

PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}


def brute_force_licence_matches(rows):
    for doc_id, text in rows:
        words = split_normalized_words(text)
        matches = [
            (start, label)
            for label, phrase in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def test_query_on_sample_data_and_edge_cases(spark, small_data, tmp_path):
    texts = [
        "MIT license",
        "cc-by cc by CC_BY cc",
        "license mit",
        "submit license",
        "general public license GNU",
    ]
    texts += [
        "gnu gnu general\npublic (license)",
        "gnu general private license",
        "MİT license",
    ]
    texts += ["apache license " * 3000]
    rows = (
        read_sample_rows(small_data, "documents", "doc_id", "text")
        + list(enumerate(texts, 500))
        + make_edge_case_rows()
    )
    rows += [(500, texts[0]), (500, "the Apache License"), (None, "cc by")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual_rows = licence_mentions(spark, str(tmp_path)).collect()
    assert_same_rows(
        [tuple(row)[:6] for row in actual_rows], brute_force_licence_matches(rows)
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual_rows
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
        for row in actual_rows
    )


def test_reworded_notices_match_only_if_key_phrases_are_intact(spark):
    mit_prefix = "Permission is hereby granted, free of charge, to any person (such as Ann Example) obtaining a copy of "
    rows = [
        (
            1,
            f"{generate_text(1, 50)} {mit_prefix}this software and its files, to deal in the Software without restriction.",
        ),
        (
            2,
            f"{mit_prefix}this software and associated documentation files (the Software), to deal in it with restriction.",
        ),
        (3, "Licensed under CC BY-NC 4.0. All rights reserved."),
        (4, "Reserved all rights; by CC NC"),
    ]
    scanned_rows = scan_licences(documents(spark, rows), NOTICES).collect()
    notices_by_id = {
        row.doc_id: [
            (notice.label, notice.start, notice.verbatim) for notice in row.notices
        ]
        for row in scanned_rows
    }
    assert (
        notices_by_id[1][0] == ("mit", 50, False)
        and notices_by_id[2] == notices_by_id[4] == []
    )
    assert notices_by_id[3] == [("cc-by-nc", 2, True), ("all-rights-reserved", 7, True)]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(documents(spark, []), [Template("vague", "some rights")])


def test_allows_arbitrary_gaps_between_key_phrases(spark):
    mit_text = "Permission is hereby granted, free of charge, to any person {0} obtaining a copy of this software and "
    mit_text += "associated documentation files (the Software), {1} to deal in the Software without restriction."
    gpl_text = "This program is free software: {0} you can redistribute it and/or modify it {1} under the terms of the "
    gpl_text += "GNU GPL as published by the Free Software Foundation"
    fillers = [
        ("holder " * first_gap, "product " * second_gap)
        for first_gap, second_gap in [(9, 0), (20, 0), (60, 60), (0, 5000)]
    ]
    cases = [
        (label, text.format(*filler))
        for label, text in [("mit", mit_text), ("gpl", gpl_text)]
        for filler in fillers
    ]
    rows = [
        (doc_id, f"{'intro ' * doc_id}{text} {generate_text(1, 50)}")
        for doc_id, (_, text) in enumerate(cases)
    ]
    rows.append((99, cases[1][1].replace("without", "with")))
    notices_by_id = {
        row.doc_id: row.notices
        for row in scan_licences(documents(spark, rows), NOTICES).collect()
    }
    first_notices = {
        doc_id: (notices[0].label, notices[0].start, notices[0].verbatim)
        for doc_id, notices in notices_by_id.items()
        if notices
    }
    assert first_notices == {
        doc_id: (label, doc_id, False) for doc_id, (label, _) in enumerate(cases)
    }
    assert [
        notice.score for notice in notices_by_id[2] + notices_by_id[7]
    ] == pytest.approx([1, 1])
