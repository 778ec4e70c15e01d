"""Connected components by alternating small-star and large-star steps over whole partitions.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014), and Park et al.,
"Partition Aware Connected Component Computation in Distributed Systems" (ICDM 2016). Every node has
a home partition. A partition represents all its nodes in a component with a single edge, so the root
of a huge component does not become a hot key. A chain of n nodes takes at most about log n iterations.
"""

from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from apronlog.functions import forests
from apronlog.session import estimate_num_partitions
from apronlog.sources.folders import scratch
from apronlog.sources.logs import materialize, write_and_reload

cloudpickle.register_pickle_by_value(forests)

LINKS_PER_TASK = 500_000

_LINK_SCHEMA = "node BIGINT, parent BIGINT, home INT"
_FORWARDED_LINK_SCHEMA = f"{_LINK_SCHEMA}, at_home BOOLEAN, settled BOOLEAN"


def component_roots(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return every linked non-root ``node`` with its ``root``, the smallest node in its component."""
    spark = links.sparkSession
    endpoints = greatest(src_col, dst_col).cast("long").alias("node"), least(
        src_col, dst_col
    ).cast("long").alias("parent")
    with scratch(spark, "links") as scratch_dir:
        edges = write_and_reload(
            links.select(*endpoints).filter("node != parent"), f"{scratch_dir}/given"
        )
        num_partitions = estimate_num_partitions(spark, edges.count(), LINKS_PER_TASK)
        edges = edges.mapInArrow(
            partial(forests.thin_out, homes=num_partitions), _LINK_SCHEMA
        )
        for iteration in count():
            joined = edges.repartitionById(num_partitions, "home").mapInArrow(
                partial(forests.join_parents, homes=num_partitions), _LINK_SCHEMA
            )
            # Many partitions emit the same edge between two roots; deduplicate so the copies don't all go to one task.
            deduplicated = joined.distinct().repartitionById(num_partitions, "home")
            forwarded = deduplicated.mapInArrow(
                partial(forests.hand_on, homes=num_partitions), _FORWARDED_LINK_SCHEMA
            )
            # Checkpoint each iteration, so the plan stays short and a lost executor costs at most one iteration.
            edges = write_and_reload(forwarded, f"{scratch_dir}/pass-{iteration}")
            if edges.filter("NOT settled").count() == 0:
                return materialize(
                    edges.filter("at_home").select("node", col("parent").alias("root")),
                    "roots",
                )
