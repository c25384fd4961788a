"""Main-text extraction from web pages, using per-host voting on content paths.

A site generates its pages from a few templates. Each page scores its containers and votes for the path of the
best one; the winning paths for a host are then applied to all its pages. This corrects pages whose article is
shorter than their comments or teasers. Votes are partially aggregated before the shuffle, and pages are never
grouped by host into a single task, however large the host.
"""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    Columns,
    evaluate_once,
    null_to_empty,
    scan_texts,
    store,
    stored,
)
from tillhouse.llm.markup import CONTAINER_TAGS, parse_page
from tillhouse.llm.url_filter import url_host
from tillhouse.llm.words import to_utf8_bytes
from tillhouse.operators.joins import join_lookup

# Fraction of a container's score propagated to its parent, so the innermost container around the text wins.
_SCORE_PROPAGATION_FACTOR = 0.6
# Semantic main-content tags score all their text with this weight, regardless of nesting depth.
_SEMANTIC_TAG_WEIGHTS = {"article": 1.5, "main": 1.1}
# Containers that only ever hold part of an article. They propagate their full score to the parent.
_ARTICLE_PART_TAGS = frozenset("details dl figure ol ul".split())


def extract_main_text(pages: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Extract the article text from each page's `html`, using the content paths selected for its `url`'s host.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed. Character
    references are decoded, and whitespace and block boundaries collapse to single spaces. A page that has no
    host, or none of its host's paths, falls back to its own best path. Null HTML yields empty text. Duplicate
    rows each count as a vote.

    Returns:
        Every input row with its `text` and the `content_path` it was extracted from (null if there is none).
    """

    @F.arrow_udf("text string, content_path string")
    def extract(sources: pa.Array, paths: pa.Array) -> pa.Array:
        results = (
            _PageLayout(source.as_py()).extract(host_paths or ())
            for source, host_paths in zip(
                sources.cast(pa.large_binary()), paths.to_pylist(), strict=True
            )
        )
        return pa.array(
            results, pa.struct({"text": pa.string(), "content_path": pa.string()})
        )

    packed_df = pages.select(
        url_host(null_to_empty("url")).alias("host"), F.struct("*").alias("row")
    )
    with_paths_df = join_lookup(
        packed_df, select_content_paths(pages, min_share), "host"
    )
    extracted_df = with_paths_df.withColumn(
        "found", evaluate_once(extract(null_to_empty("row.html"), "paths"))
    )
    passthrough_columns = pages.drop("text", "content_path").columns
    return extracted_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns), "found.*"
    )


def select_content_paths(pages: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Return each `host`'s `paths` voted for by at least `min_share` of its pages with text, most votes first."""
    pages_df = pages.select(
        url_host(null_to_empty("url")).alias("host"),
        null_to_empty("html").alias("text"),
    )
    votes_df = scan_texts(
        pages_df.filter(F.col("host") != ""),
        _vote_for_paths,
        "host string, path string",
    )
    with stored(
        votes_df.dropna().groupBy("host", "path").count(), "votes"
    ) as counts_df:
        totals_df = counts_df.groupBy("host").agg(F.sum("count").alias("turnout"))
        selected_df = join_lookup(counts_df, totals_df, "host").filter(
            F.col("count") >= min_share * F.col("turnout")
        )
        ranked_paths = F.sort_array(
            F.collect_list(F.struct("count", "path")), asc=False
        )["path"]
        return store(
            selected_df.groupBy("host").agg(ranked_paths.alias("paths")), "paths"
        )


def _vote_for_paths(batch: pa.RecordBatch) -> Columns:
    return {
        "host": batch["host"],
        "path": [
            _PageLayout(source).best_path() for source in to_utf8_bytes(batch["text"])
        ],
    }


class _PageLayout:
    """A parsed page and the elements eligible to hold its article, i.e. those outside boilerplate."""

    def __init__(self, source: bytes):
        page = parse_page(source.decode(errors="replace"))
        self.elements = page.elements
        self.runs = page.runs
        self.own_text = [0] * len(self.elements)
        for idx, text in self.runs:
            self.own_text[idx] += len(text.strip())
        self.eligible = self._outside_furniture()

    def best_path(self) -> str | None:
        """Return the container path that scores highest on non-link text, or None if there is no such text."""
        decayed_lengths = list(self.own_text)
        total_lengths = list(self.own_text)
        scores = Counter()
        # Undo one level of score decay for a headline's container, so the headline stays with the text below it.
        headline_parents = {
            element.parent for element in self.elements if element.tag == "h1"
        }
        headline_parents = {
            idx for idx in headline_parents if self.elements[idx].tag != "body"
        }
        for idx in reversed(self.eligible):
            element = self.elements[idx]
            is_candidate = (
                element.tag in CONTAINER_TAGS and element.tag not in _ARTICLE_PART_TAGS
            )
            if is_candidate and total_lengths[idx]:
                weight = _SEMANTIC_TAG_WEIGHTS.get(element.tag)
                score = (
                    weight * total_lengths[idx]
                    if weight
                    else decayed_lengths[idx]
                    / (_SCORE_PROPAGATION_FACTOR if idx in headline_parents else 1)
                )
                scores[element.path] = max(scores[element.path], score)
            if idx and element.tag != "a":
                decayed_lengths[element.parent] += decayed_lengths[idx] * (
                    _SCORE_PROPAGATION_FACTOR if is_candidate else 1
                )
                total_lengths[element.parent] += total_lengths[idx]
        return " > ".join(max(scores, key=scores.get)) if scores else None

    def extract(self, host_paths: Sequence[str]) -> tuple[str, str | None]:
        """Return (text, path) for the first host path with text.

        Falls back to the page's own best path only if no host path is present, so an empty article stays empty.
        """
        matches = [
            (text, path)
            for path in host_paths
            if (text := self._text_at(path)) is not None
        ]
        if matches:
            return max(matches, key=lambda match: bool(match[0]))
        path = self.best_path()
        return ("", None) if path is None else (self._text_at(path), path)

    def _text_at(self, path: str) -> str | None:
        segments = tuple(filter(None, path.split(" > ")))
        selected = set()
        for idx in self.eligible:
            if (
                self.elements[idx].parent in selected
                or self.elements[idx].path == segments
            ):
                selected.add(idx)
        text = "".join(
            text if idx in selected else " " * text.isspace() for idx, text in self.runs
        )
        return " ".join(text.split()) if selected else None

    def _outside_furniture(self) -> list[int]:
        """Return the indices of elements outside boilerplate, which is detected by markup or link density.

        Boilerplate markup is ignored on elements that wrap the whole page or an article headline.
        """
        size = len(self.elements)
        text_lengths = list(self.own_text)
        link_lengths = [0] * size
        link_counts = [0] * size
        has_title = [False] * size
        for idx in range(size - 1, 0, -1):
            tag = self.elements[idx].tag
            parent = self.elements[idx].parent
            text_lengths[parent] += text_lengths[idx]
            link_lengths[parent] += (
                text_lengths[idx] if tag == "a" else link_lengths[idx]
            )
            link_counts[parent] += link_counts[idx] + (tag == "a")
            has_title[parent] |= has_title[idx] or tag in ("h1", "main")
        eligible = {0: None}
        for idx, element in enumerate(self.elements):
            is_menu = (
                link_counts[idx] >= 3
                and link_lengths[idx] >= 0.8 * text_lengths[idx]
                and element.tag in CONTAINER_TAGS
            )
            is_wrapper = (
                has_title[idx]
                and 2 * text_lengths[idx] > text_lengths[0]
                and element.tag != "header"
            )
            is_headline = has_title[idx] and "article" in (
                element.tag,
                self.elements[element.parent].tag,
            )
            if (
                element.parent in eligible
                and not is_menu
                and (not element.furniture or is_wrapper or is_headline)
            ):
                eligible[idx] = None
        return list(eligible)
