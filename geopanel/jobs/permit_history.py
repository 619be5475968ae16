"""Maintain the history of each permit's dates and streets as a slowly changing dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopanel.operators.keyed import skew_join, distinct_join_keys
from geopanel.plans import versions
from geopanel.sources.store import Store


def merge_permit_batch(store: Store, batch: DataFrame) -> DataFrame:
    """Merge a feed batch into ``history``, closing superseded versions, and return the table.

    The underlying snapshots are stored in ``sightings``. History is rebuilt from them for every
    permit in the batch, so batches may overlap or arrive out of order.
    """
    snapshots = versions.get_permit_snapshots(batch)
    if store.has("history"):
        affected_keys = distinct_join_keys(batch, "eventid")
        existing = skew_join(
            store.read("sightings"), affected_keys, ["eventid"], "left_semi"
        )
        snapshots = snapshots.join(existing, "row_id", "left_anti").select(
            *existing.columns
        )
        unaffected = skew_join(
            store.read("history"), affected_keys, ["eventid"], "left_anti"
        )
        history = unaffected.unionByName(
            versions.build_permit_history(existing.unionByName(snapshots))
        )
    else:
        history = versions.build_permit_history(snapshots)
    store.commit(replace={"history": history}, append={"sightings": snapshots})
    return store.read("history")
