"""Tests that patches apply by field name to any entity and that all patching methods are consistent."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from apronlog.model import FLIGHT, FLIGHT_STATE, LOG
from apronlog.operators import history, patches, tables
from apronlog.operators.patches import Entity
from apronlog.plans import updates
from tests.support import awkward, by_hand
from tests.support.rows import assert_same_rows, create_df, select_fields, rows_of

STAND = Entity(
    key="stand",
    fields=("pier", "max span", "state"),
    immutable=("pier",),
    allowed={"state": ("open", "closed")},
    sentinel={"pier": "none"},
)
STAND_LOG_SCHEMA = "stand STRING, at INT, deleted BOOLEAN, pier STRING, `max span` DOUBLE, state STRING"


@pytest.fixture
def stands(spark):
    rows = [
        ("A1", 0, False, "A", 36.0, "open"),
        ("A2", 0, False, "A", None, "open"),
        ("X", 0, False, "none", 1.0, None),
    ]
    return spark.createDataFrame(rows, STAND_LOG_SCHEMA)


@pytest.fixture
def stand_patches(spark):
    rows = [
        ("A1", 1, False, None, 52.0, None),
        ("A1", 2, False, None, None, "closed"),
        ("A1", 3, False, "A", 80.0, None),
        ("A1", 4, False, None, 80.0, "Open"),
        ("A1", 5, True, None, None, None),
        ("X", 6, False, None, None, None),
        ("unknown", 7, False, None, 1.0, None),
        (None, 8, False, None, 1.0, None),
    ]
    return spark.createDataFrame(rows, STAND_LOG_SCHEMA)


def test_patch_table_applies_valid_patches(stands, stand_patches):
    patched_df = patches.patch_table(
        stands.drop("at", "deleted"), stand_patches, STAND, ["at"]
    )
    assert sorted(map(tuple, patched_df.collect())) == [
        ("A1", "A", 52.0, "closed", 2),
        ("A2", "A", None, "open", 0),
    ]


def test_patches_apply_independently_to_snapshot(stands, stand_patches):
    previews_df = patches.patch_separately(
        stands.drop("at", "deleted"), stand_patches, STAND, ["at"]
    )
    assert sorted(map(tuple, previews_df.collect())) == [
        (1, "A1", False, "A", 52.0, "open"),
        (2, "A1", False, "A", 36.0, "closed"),
        (6, "X", True, None, None, None),
    ]


def test_patches_apply_cumulatively_in_log(stands, stand_patches):
    history_df = history.with_prior_state(
        history.as_events(stands, stand_patches, STAND), STAND, ["at"]
    )
    results_df = (
        history.writes(history_df, STAND).filter("at > 0").select(*stands.columns)
    )
    assert sorted(map(tuple, results_df.collect())) == [
        ("A1", 1, False, "A", 52.0, "open"),
        ("A1", 2, False, "A", 52.0, "closed"),
        ("X", 6, True, None, None, None),
    ]


def test_sentinel_field_must_be_immutable():
    with pytest.raises(ValueError, match="immutable"):
        Entity(key="stand", fields=("state",), sentinel={"state": "gone"})


@pytest.mark.parametrize("seed", range(3))
def test_digests_of_overlapping_subsets_merge_to_final_state(spark, seed):
    rng = Random(seed)
    logs = [
        awkward.generate_typed_log(rng, make_row, 150, span=200)
        for make_row in (awkward.flight, awkward.order)
    ]
    events_df = updates.build_events(*[create_df(spark, log, LOG) for log in logs])
    first_df, second_df = (
        events_df.filter(pmod(F.hash("seq", "kind"), lit(3)) != excluded_bucket)
        for excluded_bucket in (0, 1)
    )
    digests_df = history.digest(first_df, FLIGHT, ["seq"]).unionByName(
        history.digest(second_df, FLIGHT, ["seq"])
    )
    states_df = history.resolve_digests(
        tables.merge_stamped(digests_df, ["rec_key"]), FLIGHT, ["seq"]
    )
    expected = by_hand.current(by_hand.apply_orders(by_hand.merge_by_seq(*logs)))
    assert_same_rows(
        states_df.filter("NOT deleted").select(*FLIGHT_STATE.names),
        select_fields(expected, *FLIGHT_STATE.names),
    )


def test_conform_to_schema_matches_columns_by_name(spark):
    df = create_df(spark, [{"WHEN": -1, "id": 3}], "WHEN TIMESTAMP, id INT")
    schema = StructType.fromDDL("id BIGINT, remark STRING, when BIGINT")
    assert rows_of(tables.conform_to_schema(df, schema)) == [
        {"id": 3, "remark": None, "when": -1}
    ]
    with pytest.raises(ValueError, match="typo"):
        tables.conform_to_schema(df.withColumn("typo", lit(1)), schema)
