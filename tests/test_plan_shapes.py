"""Tests for physical plan properties that determine job scalability."""

import re

import pytest

from tillhouse.datasets import read_cleaned, read_table, restore_landing
from tillhouse.entities import ENTITIES, ORDERS
from tillhouse.operators.batches import split_by_arrival
from tillhouse.plans.gold import KPIS
from tillhouse.plans.kpis import daily_revenue
from tillhouse.sources.chunks import read_chunks, as_single_chunks
from tillhouse.sources.delimited import decode_delimited
from tillhouse.sources.json_arrays import decode_json_arrays
from tillhouse.sources.landing import filter_loadable_files
from tillhouse.sources.reader import decode_files
from tillhouse.storage.scratch import materialize

# Methods above this bytecode size are interpreted by the JVM instead of JIT-compiled.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_cleaning_uses_single_codegen_stage_within_jit_limit(
    spark, small_data, plan_of, entity
):
    cleaned_df = read_cleaned(spark, small_data, entity)
    assert not re.search("Exchange|Python", plan_of(cleaned_df))
    (method_size,) = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(cleaned_df, "codegen")
    )
    assert "* Project" in plan_of(cleaned_df) and int(method_size) < JIT_LIMIT_BYTES


@pytest.mark.parametrize("kpi", KPIS, ids=lambda kpi: kpi.table)
def test_large_kpi_inputs_avoid_broadcast_and_single_partition(
    spark, small_data, plan_of, as_if_large, kpi
):
    plan = plan_of(
        kpi.build(*(read_cleaned(spark, small_data, entity) for entity in kpi.inputs))
    )
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_unused_columns_are_pruned(spark, small_data, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)",
        plan_of(daily_revenue(read_cleaned(spark, small_data, ORDERS))),
    )
    assert (
        "order_date" in read_schema
        and "customer_id" not in read_schema
        and "_ingested_at" not in read_schema
    )


def test_batch_predicates_are_pushed_down(spark, small_data, plan_of):
    batch_df = split_by_arrival(read_table(spark, small_data, "raw_orders"))[1]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(_ingested_at", plan_of(batch_df)
    )


def test_text_formats_are_decoded_in_jvm_without_shuffle(spark, small_data, plan_of):
    files_df = filter_loadable_files(restore_landing(spark, small_data).files(spark))
    chunks_df = materialize(read_chunks(as_single_chunks(files_df), 2), "chunks")
    for decode in (decode_delimited, decode_json_arrays):
        assert not re.search("Exchange|Python|MapInArrow", plan_of(decode(chunks_df)))
    for decoded_df in decode_files(files_df, ["csv", "txt", "json"], chunk_bytes=1000):
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan_of(decoded_df))
        assert exchange_inputs and not re.search(
            "file_bytes|text|values", "".join(exchange_inputs)
        )
