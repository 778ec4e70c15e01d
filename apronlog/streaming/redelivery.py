"""Deduplication of redelivered records across micro-batches."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from apronlog.operators.addresses import HAS_REPEATS, Addresses, all_offsets
from apronlog.sources.logs import stored_meanwhile
from apronlog.streaming.inbox import StreamInput
from apronlog.streaming.memory import StatefulBatch, KeyedState, start_stateful_query

# Checkpoint subdirectory for the journal of record addresses seen so far.
ADDRESSES = "addresses"


class RedeliveryFilter:
    """Drops records whose ``addresses`` were seen in an earlier batch. The caller handles duplicates within a batch."""

    def __init__(self, source: StreamInput, addresses: Addresses, checkpoint: str):
        self._inbox, self._addresses = source, addresses
        template_df = addresses.blocks(source.records).drop("answered")
        state = KeyedState(
            template_df, addresses.keys, f"{checkpoint}/{ADDRESSES}", merge=all_offsets
        )
        self._fetched = {state: state.fetch(addresses.of(source.records))}

    def for_each_batch(
        self, handler: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each batch's new records and label."""

        def process_batch(address_batch: StatefulBatch) -> None:
            self._with_new(
                address_batch, lambda new_df: handler(new_df, address_batch.label)
            )

        return start_stateful_query(
            self._inbox, self._inbox.records, self._fetched, process_batch
        )

    def for_each_batch_with(
        self,
        state: KeyedState,
        handler: Callable[[StatefulBatch], object],
        needs_earlier: Column | str,
    ) -> StreamingQuery:
        """Start a query like ``KeyedState.for_each_batch``, passing only new records to ``handler``."""

        def process_batch(address_batch: StatefulBatch, batch: StatefulBatch) -> None:
            self._with_new(
                address_batch, lambda new_df: handler(replace(batch, records=new_df))
            )

        state_lookups = {
            **self._fetched,
            state: state.fetch(self._inbox.records.filter(needs_earlier)),
        }
        return start_stateful_query(
            self._inbox, self._inbox.records, state_lookups, process_batch
        )

    def _with_new(
        self, address_batch: StatefulBatch, handler: Callable[[DataFrame], object]
    ) -> None:
        comparison_df = address_batch.remember(
            self._addresses.compare(address_batch.records, address_batch.earlier)
        )
        if comparison_df.filter(HAS_REPEATS).isEmpty():
            handler(address_batch.records)
            return
        is_tracked = self._addresses.is_tracked
        with stored_meanwhile(
            self._addresses.first_arrivals(
                address_batch.records.filter(is_tracked), comparison_df
            ),
            "new",
        ) as unseen_df:
            new_df = unseen_df.unionByName(address_batch.records.filter(~is_tracked))
            if not new_df.isEmpty():
                handler(new_df)
