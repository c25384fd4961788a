"""Pipeline stages that turn raw documents into training sequences, with production settings.

Each stage takes a Spark session, the previous stage's output, and a data directory containing the labels and
benchmark tables. Every stage except packing preserves its input columns, regardless of their names. Null texts
are treated as empty, null ids are allowed, and empty input produces empty output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import read_table
from tillhouse.functions.names import column
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.frames import join_to_documents
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.quality import score_quality
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.substrings import remove_duplicate_substrings
from tillhouse.llm.tokens import tokenize_documents

# This tokenizer discards whitespace, so it can be applied word by word.
_TOKENIZER_FILE = "word_bpe_49k.json"


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with the quality classifier. All are kept if either class has no labelled examples."""
    scored = score_quality(docs, training_labels(spark, data_dir))
    return join_to_documents(docs, scored.filter(~F.col("keep")), "left_anti")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate passages, update `n_chars`, and drop documents whose words were all removed."""
    passthrough_columns = [name for name in docs.columns if name != "text"]
    cleaned = remove_duplicate_substrings(
        docs.select(
            "doc_id",
            "text",
            F.struct(*map(column, passthrough_columns)).alias("others"),
        )
    )
    is_unchanged = F.col("n_removed") == 0
    output_columns = {
        "text": F.col("text"),
        **{name: F.col("others")[name] for name in passthrough_columns},
    }
    if "n_chars" in output_columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        output_columns["n_chars"] = F.when(
            is_unchanged, output_columns["n_chars"]
        ).otherwise(new_length)
    remaining = cleaned.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    return remaining.select(
        *(output_columns[name].alias(name) for name in docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    contamination = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return join_to_documents(
        docs, contamination.filter(F.size("hit_words") > 0), "left_anti"
    )


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token ids and position in a training sequence."""
    packed = pack_pieces(tokenize_with_checksums(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set used to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with a CRC-32 of their token ids. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    return tokenize_documents(docs, path, word_by_word=True).withColumn(
        "ids_crc32", F.crc32("ids")
    )
