"""Streaming ingestion of `order_pages` as they are fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.changes import filter_newer_rows
from tillbook.operators.landing import (
    FETCH_ORDER,
    PAGE_KEY,
    latest_usable_responses,
    read_responses,
)
from tillbook.session import repartition_small_scan
from tillbook.sources.scratch import cached, materialize
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.job import StreamJob, is_batch_committed


class PageIngestionJob(StreamJob):
    """Upserts each page's latest usable response into `records` and quarantines `unusable` ones.

    A page's records stay in the partition of the batch that first ingested it.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse, "page_landing")
        self._versions = warehouse.buckets("live_page_versions", *PAGE_KEY)
        self.records = warehouse.table("live_orders_raw")
        self.unusable = warehouse.table("live_unusable_pages")

    def store(self, updates: DataFrame, batch: int) -> None:
        parsed = read_responses(repartition_small_scan(updates, "page_id"))
        unusable_payload = F.expr("if(records IS NULL, payload, NULL)")
        with cached(parsed.withColumn("payload", unusable_payload)) as responses:
            if not is_batch_committed(self.unusable, responses, batch):
                unusable_responses = responses.filter("records IS NULL").drop("records")
                self.unusable.put_partition(
                    unusable_responses, "batch", batch, batch=batch
                )
            self._replace_pages(responses, batch)

    def _replace_pages(self, responses: DataFrame, batch: int) -> None:
        latest = latest_usable_responses(responses)
        first_batch = F.lit(batch)
        if self._versions.table.exists():
            stored_versions = self._versions.read_near(responses)
            page_partitions = stored_versions.select(*PAGE_KEY, "first_batch")
            newer = filter_newer_rows(latest, stored_versions, PAGE_KEY, FETCH_ORDER)
            latest = newer.join(page_partitions, list(PAGE_KEY), "left")
            first_batch = F.coalesce("first_batch", first_batch)
        latest = materialize(latest.withColumn("first_batch", first_batch))
        # An empty page yields one tombstone (null `record_no`) that deletes its earlier rows.
        records = latest.selectExpr(
            "*", "posexplode_outer(records) AS (record_no, record)"
        )
        rows = records.selectExpr(
            *PAGE_KEY,
            "record_no",
            "page_id",
            "record.*",
            "first_batch",
            "record_no IS NULL AS is_empty",
        )
        self.records.upsert(rows, PAGE_KEY, "first_batch", remove="is_empty")
        # Write the versions last: until they are committed, a retry replaces the same pages.
        self._versions.upsert(latest.drop("records"), PAGE_KEY)
