"""Fuzzy matching of strings within edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_inner_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize


def pairs_within_one_edit(
    df: DataFrame, key_col: str, scope_col: str, text_col: str
) -> DataFrame:
    """Find all pairs of rows with the same `scope_col` whose `text_col` values are within edit distance 1.

    Returns `<key_col>_a` < `<key_col>_b`, `scope_col` and `edit_distance`. Each distinct string is expanded into
    itself and its single-character deletions. Two strings are one edit apart if and only if they match after
    deleting the same position, or one equals a deletion of the other, so only true matches are paired.
    """
    hashed_df = (
        df.select(key_col, scope_col, text_col)
        .dropna()
        .withColumn("spelling", F.xxhash64(scope_col, text_col))
    )
    hashed_df = materialize(hashed_df, "spellings")
    distinct_texts = (
        hashed_df.drop(key_col)
        .distinct()
        .repartition(get_shuffle_partitions(df.sparkSession), "spelling")
    )
    delete_pos = F.col("gap")
    variant_text = F.when(delete_pos == 0, F.col(text_col)).otherwise(
        F.overlay(text_col, F.lit(""), delete_pos, 1)
    )
    variants = distinct_texts.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    ).select(F.xxhash64(scope_col, variant_text).alias("variant"), "gap", "spelling")
    other_pos = F.col("other_gap")
    fuzzy_matches = (
        variants.hint("merge")
        .join(variants.toDF("variant", "other_gap", "other"), "variant")
        .filter(
            (F.col("spelling") < F.col("other"))
            & ((delete_pos == other_pos) | (delete_pos == 0) | (other_pos == 0))
        )
        .select("spelling", "other")
    )
    duplicate_hashes = hashed_df.groupBy("spelling").count().filter(F.col("count") > 1)
    exact_matches = duplicate_hashes.select(
        "spelling", F.col("spelling").alias("other")
    )
    candidates = materialize(
        fuzzy_matches.distinct().unionByName(exact_matches), "close-spellings"
    )

    other_df = hashed_df.toDF("other_key", "other_scope", "other_text", "other")
    pairs = skew_inner_join(
        skew_inner_join(hashed_df, candidates, "spelling"), other_df, "other"
    )
    is_canonical_pair = (F.col("spelling") != F.col("other")) | (
        F.col(key_col) < F.col("other_key")
    )
    # Candidates are matched by hash, so compare the actual strings to rule out collisions.
    distance = F.when(F.col(text_col) == F.col("other_text"), 0).otherwise(
        F.levenshtein(text_col, "other_text", 1)
    )
    return pairs.filter(
        is_canonical_pair & (F.col(scope_col) == F.col("other_scope")) & (distance >= 0)
    ).select(
        F.least(key_col, "other_key").alias(f"{key_col}_a"),
        F.greatest(key_col, "other_key").alias(f"{key_col}_b"),
        scope_col,
        distance.alias("edit_distance"),
    )
