"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "keep",
    "text_hash",
    "fingerprint",
    "component_id",
    "n_words",
    "removed",
    "length",
    "position",
    "features",
    "others",
    "row",
    "words",
    "_key",
    "_row",
    "_salt",
    "odd.name",
)
# Two texts that collide under Spark's 32-bit `hash`.
HASH_COLLISION_TEXTS = ("note 16846", "la " * 40 + "37905")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = ["ba", "ne", "ti", "lor", "um", "ska", "re", "ö", "vi", "dan"]

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(
            ["", "", "", "", "", "", ",", "."]
        )

    return " ".join(generate_word() for _ in range(n_words)).capitalize()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, special characters, long text, duplicate rows and ids, and boundary ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "one"),
        (904, "ÀÉ İ K no-break em \x00\x1c😀 é ΟΔΟΣ it's 12,5"),
        (905, generate_text(905, 60_000)),
        (906, generate_text(906, 50)),
        (906, generate_text(906, 50)),
        (907, generate_text(907, 60)),
        (907, generate_text(908, 70)),
        (None, generate_text(909, 80)),
        (None, None),
        (-(2**63), generate_text(910, 40)),
        (2**63 - 1, "x" * 5000),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    add_conflicting_columns: bool = True,
) -> DataFrame:
    """Create a multi-partition documents DataFrame, optionally with extra columns to expose name collisions."""
    ids, texts = tuple(zip(*rows, strict=True)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).coalesce(3)
    return (
        df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
        if add_conflicting_columns
        else df
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
