"""Find obsolete table and checkpoint files. Deleting them is left to the operator."""

from pyspark.sql import DataFrame, SparkSession

from apronlog.sources.keyed_table import KeyedTable
from apronlog.streaming.memory import list_merged_segments
from apronlog.streaming.redelivery import ADDRESSES


def superseded_folders(spark: SparkSession, location: str) -> DataFrame:
    """List the folders of a keyed table or service checkpoint that are eligible for deletion.

    New readers and restarted services no longer read them. Before deleting, wait for running queries
    to finish and for any service that exports the table's changes to catch up.
    """
    if KeyedTable.exists(spark, location):
        folders = KeyedTable(spark, location).superseded()
    else:
        folders = list_merged_segments(spark, location) + list_merged_segments(
            spark, f"{location}/{ADDRESSES}"
        )
    return spark.createDataFrame([(folder,) for folder in folders], "folder STRING")
