"""Aircraft rotation analysis: turnarounds and swap groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from apronlog.functions.times import micros_between
from apronlog.model import ARRIVAL, DEPARTURE, RESERVED_KEY
from apronlog.operators.components import component_roots
from apronlog.operators.skew import salted_join
from apronlog.operators.tables import to_table
from apronlog.operators.timeline import last_before, scan_in_order
from apronlog.plans import legs
from apronlog.sources.logs import materialize


def find_turnarounds(log: DataFrame, *arrival_fields: str) -> DataFrame:
    """Pair each arrival with its aircraft's next current flight by gate time, if that flight is a departure.

    Each of ``arrival_fields`` is added as ``<field>_l``.
    """
    projected = log.select(
        "rec_key", "seq", "deleted", "kkn", "lsk", "stt", *arrival_fields
    )
    scheduled = (
        to_table(projected, "rec_key", ["seq"])
        .filter(legs.has_valid_side())
        .dropna(subset=["kkn", "stt"])
    )
    timetable = materialize(scheduled.drop("seq"), "timetable")
    previous = last_before(struct("rec_key", "lsk", "stt", *arrival_fields))
    return (
        scan_in_order(
            timetable, ["kkn"], ["stt", "lsk", "rec_key"], {"previous": previous}
        )
        .filter(f"previous.lsk = '{ARRIVAL}' AND lsk = '{DEPARTURE}'")
        .withColumn("ground_micros", micros_between("previous.stt", "stt"))
        .selectExpr(
            "kkn",
            "previous.rec_key AS arrival_key",
            "rec_key AS departure_key",
            "previous.stt AS stt_l",
            "stt AS stt_s",
            "ground_micros",
            *[f"previous.{name} AS {name}_l" for name in arrival_fields],
        )
    )


def find_swap_groups(log: DataFrame) -> DataFrame:
    """Assign each aircraft to a swap group: a connected component of aircraft linked by shared flights."""
    assigned = log.filter("NOT deleted AND kkn IS NOT NULL")
    flight_aircraft = assigned.filter(col("rec_key") != RESERVED_KEY).select(
        "rec_key", "kkn"
    )
    # An edge from each of a flight's aircraft to the one with the lowest ID connects them without generating all pairs.
    id_bounds = flight_aircraft.groupBy("rec_key").agg(
        F.min("kkn").alias("least"), F.max("kkn").alias("greatest")
    )
    edges = salted_join(
        flight_aircraft.distinct(),
        id_bounds.filter("least < greatest"),
        ["rec_key"],
        ["kkn"],
        like=flight_aircraft,
    )
    roots = component_roots(edges, "kkn", "least").withColumnRenamed("node", "kkn")

    aircraft = assigned.select("kkn").distinct()
    members = aircraft.join(roots, "kkn", "left").selectExpr(
        "kkn", "coalesce(root, kkn) AS root"
    )
    sizes = roots.groupBy("root").agg(count("*").alias("n_others"))
    return salted_join(
        members, sizes, ["root"], ["kkn"], "left", like=roots
    ).selectExpr("kkn", "root AS group_id", "coalesce(n_others, 0) + 1 AS group_size")
