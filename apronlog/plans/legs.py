"""Read model of each aircraft's most recently written arrival and departure.

An aircraft has a *leg* for each side that has been written, holding each field's last non-null value
in log order. The two legs form its *pair*. The model treats the log as a stream of upserts, so a
deleted or reassigned flight stays in its leg until another write replaces it; only ``live_pairs``
applies retractions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull

from apronlog.functions.latest import last_written, position, stamp_with_position
from apronlog.model import ARRIVAL, DEPARTURE, PAIR, SIDES
from apronlog.operators.tables import merge_stamped
from apronlog.operators.timeline import last_before, scan_in_order
from apronlog.plans import flights

LEG_FIELDS = ("fla", "knr", "saa", "stt")
LEG_COLUMNS = ("kkn_key", "fla_agg", "knr_agg", "lsk_agg", "saa_agg", "stt_agg")

IS_PAIRED = "has_l AND has_s"


def has_valid_side() -> Column:
    """Check that a flight's side is either arrival or departure."""
    return col("lsk").isin(*SIDES)


def filter_by_side(log: DataFrame, side: str) -> DataFrame:
    """Return the non-deleted records for ``side`` (arrival or departure). Supports streaming."""
    return log.filter(~col("deleted") & (col("lsk") == side))


def writes(log: DataFrame) -> DataFrame:
    """Return the records that update a leg. Supports streaming."""
    return log.filter(expr("NOT deleted AND kkn IS NOT NULL") & has_valid_side())


def _get_writes_and_sort_columns(
    log: DataFrame, order: Sequence[str] | None = None
) -> tuple[DataFrame, Sequence[str]]:
    """Return the log's ``writes`` and their sort columns: ``order`` if given, otherwise the write order."""
    return (writes(log), order) if order else flights.with_write_order(writes(log))


def latest_legs(log: DataFrame) -> DataFrame:
    """Return the latest leg for each aircraft and side. Supports streaming."""
    writes_df, order = _get_writes_and_sort_columns(log)
    return (
        writes_df.groupBy(col("kkn").alias("kkn_key"), col("lsk").alias("lsk_agg"))
        .agg(
            *[
                last_written(col(name), order).alias(f"{name}_agg")
                for name in LEG_FIELDS
            ]
        )
        .select(*LEG_COLUMNS)
    )


def join_legs(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Join the arrival and departure ``latest_legs`` on aircraft to form pairs."""

    def add_column_suffix(legs: DataFrame, suffix: str) -> DataFrame:
        return legs.selectExpr(
            *[f"{column} AS {column.split('_')[0]}_{suffix}" for column in LEG_COLUMNS]
        )

    return add_column_suffix(arrivals, "l").join(
        add_column_suffix(departures, "s"), expr("kkn_l = kkn_s")
    )


def build_side_columns(fields: Sequence[str] = LEG_FIELDS) -> dict[str, Column]:
    """Build expressions that pivot a write by side into ``has_l`` and ``<field>_l``, or their ``_s`` equivalents."""
    sources = {"has": "true", **{name: name for name in fields}}
    return {
        f"{name}_{side.lower()}": expr(f"IF(lsk = '{side}', {source}, NULL)")
        for side in SIDES
        for name, source in sources.items()
    }


def slots(
    log: DataFrame,
    order: Sequence[str] | None = None,
    fields: Sequence[str] = LEG_FIELDS,
) -> DataFrame:
    """Return one row per aircraft with its arrival leg, departure leg or both.

    Both sides are computed in one aggregation, which needs a single shuffle and, unlike a join of
    two aggregations, supports streaming.
    """
    writes_df, order = _get_writes_and_sort_columns(log, order)
    agg_exprs = [
        (F.max(value) if name.startswith("has_") else last_written(value, order)).alias(
            name
        )
        for name, value in build_side_columns(fields).items()
    ]
    return writes_df.groupBy("kkn").agg(*agg_exprs)


def build_versioned_slots(
    log: DataFrame,
    known: DataFrame | None = None,
    fields: Sequence[str] = LEG_FIELDS,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Build ``slots`` with each value's log position, so they can be stored and updated incrementally.

    ``known`` holds versioned slots from other parts of the log, which may be newer or overlap this one.
    """
    writes_df, order = _get_writes_and_sort_columns(log, order)
    versioned_df = writes_df.select(
        "kkn", *stamp_with_position(build_side_columns(fields), position(order))
    )
    return merge_stamped(
        versioned_df if known is None else versioned_df.unionByName(known), ["kkn"]
    )


def drop_slot_versions(slots_df: DataFrame) -> DataFrame:
    """Convert the output of ``build_versioned_slots`` to plain ``slots``."""
    return slots_df.selectExpr(
        *[
            name if name == "kkn" else f"{name}.value AS {name}"
            for name in slots_df.columns
        ]
    )


def select_pair_columns(slots_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Project ``slots`` rows to the pair table schema, preceded by ``passthrough_cols``."""
    derived_cols = {
        "kkn_l": "kkn",
        "kkn_s": "kkn",
        "lsk_l": f"'{ARRIVAL}'",
        "lsk_s": f"'{DEPARTURE}'",
    }
    return slots_df.selectExpr(
        *passthrough_cols,
        *[f"{derived_cols.get(name, name)} AS {name}" for name in PAIR.names],
    )


def pairs(log: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
    """Return one row per aircraft that has both legs. Supports streaming."""
    return select_pair_columns(slots(log, order).filter(IS_PAIRED))


def _forward_fill(
    log: DataFrame, keys: Sequence[str], values: dict[str, Column]
) -> DataFrame:
    """Deduplicate the writes and forward-fill ``values`` within each key in log order."""
    writes_df, order = _get_writes_and_sort_columns(log)
    with_previous_df = scan_in_order(
        writes_df,
        keys,
        order,
        {name: last_before(value) for name, value in values.items()},
    )
    return with_previous_df.withColumns(
        {name: coalesce(value, name) for name, value in values.items()}
    )


def build_leg_changelog(log: DataFrame) -> DataFrame:
    """Build the changelog of ``latest_legs``: the state of the updated leg after each write."""
    filled_df = _forward_fill(
        log, ["kkn", "lsk"], {f"{name}_agg": col(name) for name in LEG_FIELDS}
    )
    return filled_df.withColumnsRenamed({"kkn": "kkn_key", "lsk": "lsk_agg"}).select(
        "seq", *LEG_COLUMNS
    )


def build_pair_changelog(log: DataFrame) -> DataFrame:
    """Build the changelog of ``pairs``: the aircraft's pair after each write, once both legs exist."""
    return select_pair_columns(
        _forward_fill(log, ["kkn"], build_side_columns()).filter(IS_PAIRED), "seq"
    )


def build_live_slots(current_flights: DataFrame) -> DataFrame:
    """Build ``slots`` rows, taking all fields from the latest current flight per aircraft and side."""
    leg_sql = f"struct(true AS has, {', '.join(LEG_FIELDS)})"
    suffixes = [side.lower() for side in SIDES]
    return (
        current_flights.filter(isnotnull("kkn") & has_valid_side())
        .groupBy("kkn")
        .agg(
            *[
                expr(
                    f"max_by({leg_sql}, IF(lsk = '{side}', seq, NULL)) AS leg_{side.lower()}"
                )
                for side in SIDES
            ]
        )
        .selectExpr(
            "kkn",
            *[
                f"leg_{s}.{name} AS {name}_{s}"
                for s in suffixes
                for name in ("has", *LEG_FIELDS)
            ],
        )
    )


def live_pairs(log: DataFrame) -> DataFrame:
    """Build pairs from current flights only, so that deleted and reassigned flights are retracted."""
    return select_pair_columns(build_live_slots(flights.current(log)).filter(IS_PAIRED))
