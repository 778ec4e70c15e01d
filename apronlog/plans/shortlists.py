"""Each aircraft's newest current flights per side, from which one moves up when a leg is taken out.

A shortlist is an array of flights, newest first. Where it was cut short, an entry marked ``is_cut``
stands for all the flights from its position down. Only when such an entry reaches the top must the
aircraft's older flights be looked up.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    sort_array,
    struct,
    when,
)

from apronlog.model import SIDES
from apronlog.plans import legs

LENGTH = 4

_SUFFIXES = {side: side.lower() for side in SIDES}


def build_shortlists(aircraft: DataFrame, latest_records: DataFrame) -> DataFrame:
    """Build shortlists for ``aircraft`` from the latest records of all their flights."""
    return _newest(aircraft, _to_shortlist_entries(latest_records))


def update_shortlists(known: DataFrame, latest_records: DataFrame) -> DataFrame:
    """Merge the ``latest_records`` of changed flights into the existing shortlists.

    ``known`` must include any existing shortlists of the aircraft these flights are removed from or assigned to.
    """
    arrivals, departures = (
        known.selectExpr("kkn", f"'{side}' AS lsk", f"inline(list_{suffix})")
        for side, suffix in _SUFFIXES.items()
    )
    updated_keys = latest_records.selectExpr("rec_key AS rewritten")
    unchanged = arrivals.union(departures).join(
        updated_keys, expr("rec_key = rewritten AND NOT is_cut"), "left_anti"
    )
    return _newest(known, unchanged.unionByName(_to_shortlist_entries(latest_records)))


def is_exhausted() -> Column:
    """Check whether either of an aircraft's shortlists starts with a truncation marker."""
    return expr(
        " OR ".join(
            f"get(list_{suffix}, 0).is_cut <=> true" for suffix in _SUFFIXES.values()
        )
    )


def to_slots(shortlists: DataFrame) -> DataFrame:
    """Select the first entry of each shortlist, using the ``legs.slots`` schema."""
    columns = []
    for suffix in _SUFFIXES.values():
        columns.append(f"size(list_{suffix}) > 0 AS has_{suffix}")
        columns += [
            f"get(list_{suffix}, 0).{name} AS {name}_{suffix}"
            for name in legs.LEG_FIELDS
        ]
    return shortlists.selectExpr("kkn", *columns)


def _to_shortlist_entries(latest_records: DataFrame) -> DataFrame:
    return legs.writes(latest_records).selectExpr(
        "kkn", "lsk", "seq", "false AS is_cut", "rec_key", *legs.LEG_FIELDS
    )


def _newest(aircraft: DataFrame, entries: DataFrame) -> DataFrame:
    """Collect the latest ``entries`` into shortlists, with empty lists for ``aircraft`` that have no entries."""
    candidates = entries.unionByName(aircraft.select("kkn"), allowMissingColumns=True)
    # Spark pushes the row number limit into each task, which avoids shuffling all flights of a busy aircraft.
    row_number = F.row_number().over(
        Window.partitionBy("kkn", "lsk").orderBy(desc("seq"), desc("is_cut"))
    )
    top_entries = candidates.withColumn("place", row_number).filter(
        col("place") <= LENGTH + 1
    )
    entry = struct(
        "seq",
        expr(f"is_cut OR place > {LENGTH}").alias("is_cut"),
        "rec_key",
        *legs.LEG_FIELDS,
    )
    shortlist_columns = [
        sort_array(collect_list(when(col("lsk") == side, entry)), asc=False).alias(
            f"list_{suffix}"
        )
        for side, suffix in _SUFFIXES.items()
    ]
    return top_entries.groupBy("kkn").agg(*shortlist_columns)
