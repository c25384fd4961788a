"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Run it as `python corpus_pipeline.py DATA_DIR OUTPUT_DIR`, or through spark-submit.
"""

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import read_table
from tillhouse.llm import stages
from tillhouse.llm.frames import store, stored
from tillhouse.llm.packing import assemble_sequences
from tillhouse.session import build_session

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("simhash_near_dedup", stages.keep_one_of_each_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("best_fit_packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces with their token ids.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next stage,
    so losing an executor only reruns tasks of the current stage. Only the final output is retained after the run.
    """
    *filter_stages, (final_name, final_stage) = STAGES
    docs_df = read_table(spark, sf_dir, "documents")
    with ExitStack() as checkpoints:
        for name, stage in filter_stages:
            docs_df = checkpoints.enter_context(
                stored(stage(spark, docs_df, sf_dir), name)
            )
        return store(final_stage(spark, docs_df, sf_dir), final_name)


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the training sequences of a data folder's documents as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="a new folder, which gets one row per sequence"
    )
    args = parser.parse_args(arguments)
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
