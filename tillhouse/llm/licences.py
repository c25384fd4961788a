"""Detection of verbatim and reworded licence notices, using a positional index of their rarest words.

Template words are weighted by their inverse document frequency (IDF) in the corpus. The index stores the template
offsets of the two highest-weighted words (the anchors) of each key phrase. Occurrences of the rarer anchor in a
document are looked up, and kept if the other anchor is at the same relative offset as in the template. The passage
is then extracted and checked for all required key phrases, which may appear in any order within roughly the
template's length, or at any distance after the first one. The weights therefore affect cost and score, but never
cause such a passage to be missed. No Python runs on executors, and texts are read once and never shuffled.
"""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    KEY_COLUMNS,
    join_results,
    select_keyed_texts,
    create_literal_df,
    evaluate_once,
    store,
)
from tillhouse.llm.words import PLAIN_WORD, plain_words

_INDEX_SCHEMA = "word string, offset int, partner string, partner_offset int, template int, length int, opens boolean"
_TEMPLATE_SCHEMA = """
    template int, label string, wording array<string>, weights array<double>, phrases array<string>, tails array<int>
"""
# Extra words included at each end of a passage, beyond the template length, to allow for inserted names and years.
_SLACK_WORDS = 8


class Template(NamedTuple):
    """A licence `label` and its notice `text`, with the required key phrases in square brackets."""

    label: str
    text: str

    @property
    def words(self) -> list[str]:
        return _tokenize(self.text)

    @property
    def phrases(self) -> list[range]:
        """The range of word indices covered by each key phrase."""
        matches = re.finditer(r"\[[^]]*]", self.text)
        return [
            range(*(len(_tokenize(self.text[:offset])) for offset in match.span()))
            for match in matches
        ]


def scan_licences(
    docs: DataFrame, templates: Sequence[Template], min_score: float = 0.5
) -> DataFrame:
    """Find passages containing all of a template's key phrases and at least `min_score` of its words by IDF weight.

    Words are compared with ASCII punctuation removed and A-Z lowercased. Null text has no words. A notice with
    inserted words may be reported at more than one start position.

    Returns:
        For each row: its key, `n_words` and its `notices` in text order. Each notice has its `start` word index,
        its `template` index and `label`, its `score`, and a `verbatim` flag.
    """
    if not templates or not all(
        template.phrases and all(template.phrases) for template in templates
    ):
        raise ValueError(
            "there must be templates, each with a key phrase in square brackets"
        )
    spark = docs.sparkSession
    doc_words_df = store(_find_template_words(docs, templates), "census")
    doc_freqs = dict(
        doc_words_df.select(F.explode("present")).groupBy("col").count().collect()
    )
    num_docs = doc_words_df.count()
    postings, template_rows = [], []
    for template_id, template in enumerate(templates):
        words = template.words
        idf = [
            1 + math.log((1 + num_docs) / (1 + doc_freqs.get(word, 0)))
            for word in words
        ]
        for phrase in template.phrases:
            anchors = sorted(phrase, key=idf.__getitem__, reverse=True)[:2]
            is_opening = len(template.phrases) > 1 and phrase == template.phrases[0]
            postings.append(
                (
                    words[anchors[0]],
                    anchors[0],
                    words[anchors[-1]],
                    anchors[-1],
                    template_id,
                    len(words),
                    is_opening,
                )
            )
        phrases = [
            " ".join(words[phrase.start : phrase.stop]) for phrase in template.phrases
        ]
        suffix_lengths = [len(words) - phrase.start for phrase in template.phrases]
        template_rows.append(
            (template_id, template.label, words, idf, phrases, suffix_lengths)
        )
    candidates_df = _find_candidates(
        doc_words_df, create_literal_df(spark, postings, _INDEX_SCHEMA)
    )
    notices_df = _verify_candidates(
        candidates_df, create_literal_df(spark, template_rows, _TEMPLATE_SCHEMA)
    ).filter(F.col("score") >= min_score)
    sorted_notices = F.sort_array(
        F.collect_set(F.struct("start", "template", "label", "score", "verbatim"))
    ).alias("notices")
    result_df = join_results(
        doc_words_df.select(*KEY_COLUMNS, "n_words"),
        notices_df.groupBy(*KEY_COLUMNS).agg(sorted_notices),
    )
    return result_df.withColumn("notices", F.coalesce("notices", F.array()))


def _tokenize(text: str) -> list[str]:
    return re.findall(PLAIN_WORD, text.encode().lower().decode())


def _find_template_words(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Find the template words `present` in each document.

    If they cover all key phrases of a template, `words` also keeps their positions, with all other words blanked.
    """
    vocabulary = sorted({word for template in templates for word in template.words})
    phrase_words = [
        [template.words[idx] for phrase in template.phrases for idx in phrase]
        for template in templates
    ]
    may_match = F.exists(
        F.lit(phrase_words),
        lambda required: F.size(F.array_except(required, "present")) == 0,
    )
    masked_words = F.transform(
        "words", lambda word: F.when(word.isin(vocabulary), word).otherwise("")
    )
    return (
        select_keyed_texts(docs)
        .withColumn("words", plain_words(F.col("text")))
        .withColumn(
            "present",
            F.array_distinct(F.filter("words", lambda word: word.isin(vocabulary))),
        )
        .withColumns(
            {
                "n_words": F.size("words").cast("long"),
                "words": F.when(may_match, masked_words),
            }
        )
        .drop("text")
    )


def _find_candidates(doc_words_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Find passages where two anchor words have the same relative offset as in a template, with the implied `start`.

    The template is expected within the first `span` words. If the anchors belong to the first of several key
    phrases (`opens`), the passage extends to the end of the document.
    """
    positions_df = doc_words_df.select(
        *KEY_COLUMNS, "words", F.posexplode("words").alias("position", "word")
    )
    start = F.col("position") - F.col("offset")
    leading_slack = F.least(start, F.lit(_SLACK_WORDS))
    span = leading_slack + F.col("length") + _SLACK_WORDS
    passage = F.slice(
        "words",
        start - leading_slack + 1,
        F.when(F.col("opens"), F.size("words")).otherwise(span),
    )
    return (
        positions_df.join(F.broadcast(index_df), "word")
        .filter(F.get("words", start + F.col("partner_offset")) == F.col("partner"))
        .withColumns(
            {"start": start, "lead": leading_slack, "span": span, "passage": passage}
        )
        .select(*KEY_COLUMNS, "template", "start", "lead", "span", "passage")
    )


def _verify_candidates(candidates_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    def pad_with_spaces(text: Column) -> Column:
        return F.concat(F.lit(" "), text, F.lit(" "))

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    def has_phrase(words: Column, phrase: Column) -> Column:
        return pad_with_spaces(F.array_join(words, " ")).contains(
            pad_with_spaces(phrase)
        )

    def has_all_phrases(words: Column) -> Column:
        return F.forall("phrases", lambda phrase: has_phrase(words, phrase))

    def find_passage_end(phrase: Column, suffix_length: Column) -> Column:
        """Return the passage's end position, assuming the template's last `suffix_length` words start at `phrase`."""
        prefix = F.split_part(
            pad_with_spaces(F.array_join(passage, " ")),
            pad_with_spaces(phrase),
            F.lit(1),
        )
        return F.regexp_count(prefix, F.lit(" ")) + suffix_length + _SLACK_WORDS

    passage = F.col("passage")
    span_words = F.slice(passage, 1, F.col("span"))
    needs_extension = has_phrase(span_words, F.col("phrases")[0]) & ~has_all_phrases(
        span_words
    )
    trimmed_passage = F.when(
        needs_extension,
        F.slice(
            passage, 1, F.array_max(F.zip_with("phrases", "tails", find_passage_end))
        ),
    ).otherwise(span_words)
    matched_weights = F.zip_with(
        "wording",
        "weights",
        lambda word, weight: F.array_contains(passage, word).cast("int") * weight,
    )
    is_exact_match = F.slice(
        passage, F.greatest("lead", F.lit(0)) + 1, F.size("wording")
    ) == F.col("wording")
    joined_df = candidates_df.join(F.broadcast(templates_df), "template").withColumn(
        "passage", evaluate_once(trimmed_passage)
    )
    return joined_df.filter(has_all_phrases(passage)).withColumns(
        {
            "score": sum_array(matched_weights) / sum_array(F.col("weights")),
            "verbatim": (F.col("start") >= 0) & is_exact_match,
        }
    )
