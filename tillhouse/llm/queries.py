"""Queries that run the corpus operators on a data directory with production settings.

The input tables are documents (doc_id, text, ...), labels (doc_id, quality, toxic), benchmark (item_id, text),
pages (page_id, url, html) and embeddings (vec_id, embedding). Large output values are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import read_table
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.frames import null_to_empty
from tillhouse.llm.language_model import score_documents, train_masked_model
from tillhouse.llm.licence_notices import NAMES, NOTICES
from tillhouse.llm.licences import scan_licences
from tillhouse.llm.neighbours import build_index, search
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.quality import score_quality
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.stages import tokenize_with_checksums, is_held_out, training_labels
from tillhouse.llm.substrings import remove_duplicate_substrings
from tillhouse.llm.url_filter import SiteRule, classify_urls, mine_block_rules

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, mining block rules from pages labelled toxic or low quality."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_unwanted = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), is_unwanted
    )
    return classify_urls(
        pages, SITE_RULES, mine_block_rules(pages.join(labels, "page_id"))
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    predicted = F.col("keep").cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked language model trained on all documents."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train_masked_model(docs)).drop("text_hash")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors, neighbours=20), vectors.filter(F.col("vec_id") % 20 == 0)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by duplicate 35-word passages, and hash the remaining text."""
    cleaned = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece a position in a 2,048-token training sequence."""
    return pack_pieces(
        tokenize_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")
    )


def licence_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a licence family, along with the labels of all its licence notices."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    scanned = scan_licences(
        read_table(spark, data_dir, "documents"), (*NAMES, *NOTICES)
    )
    name_matches = F.filter(
        "notices", lambda notice: (notice["template"] < len(NAMES)) & notice["verbatim"]
    )
    return scanned.withColumn("named", name_matches).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").cast("long").alias("first_word"),
        F.array_max("named.start").cast("long").alias("last_word"),
        format_labels(F.col("named")).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )
