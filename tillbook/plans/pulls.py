"""Jobs that call the order and FX rate APIs and append the raw responses to the inputs.

Failed responses are stored too: the landing step decides which response to use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import landing
from tillbook.operators.landing import PAGE_SIZE
from tillbook.sources.api import Endpoint, fetch_responses
from tillbook.sources.inputs import append_to_input, read_input
from tillbook.sources.scratch import materialize

# Request batches double in size up to this many pages per connection.
_MAX_PAGES_PER_BATCH = 256

# Gaps are split into chunks of this many pages to distribute their expansion across tasks.
_STRETCH = 10_000


class IncompletePull(RuntimeError):
    """Raised when the order API stops responding before the partial page that ends a pull."""


def pull_orders(
    spark: SparkSession,
    data_dir: str,
    endpoint: Endpoint,
    pull_id: int,
    page_size: int = PAGE_SIZE,
    first_page: int = 0,
) -> None:
    """Fetch pages in growing parallel batches until one is partial, appending to `order_pages`.

    The endpoint may use `{pull_id}`, `{range_start}` and the inclusive `{range_end}`. Individual
    failed pages appear as gaps. A batch with no valid response is stored and then raises
    `IncompletePull`; `refetch_gaps` resumes from that point.
    """
    start_page = first_page
    batch_size = endpoint.connections
    while True:
        offsets = spark.range(
            start_page * page_size, (start_page + batch_size) * page_size, page_size
        )
        pages_to_fetch = offsets.selectExpr(
            f"{pull_id}L AS pull_id", "id AS range_start"
        )
        pages = _fetch_pages(pages_to_fetch, endpoint, page_size)
        valid_page_count, last_page_offset = (
            landing.read_responses(pages)
            .selectExpr(
                "count(records)",
                f"min(if(array_size(records) < {page_size}, range_start, NULL))",
            )
            .first()
        )
        if last_page_offset is not None:
            pages = pages.filter(f"range_start <= {last_page_offset}")
        append_to_input(pages, data_dir, "order_pages")
        if last_page_offset is not None:
            return
        if not valid_page_count:
            raise IncompletePull(
                f"Pull {pull_id} got no usable answer from {start_page * page_size} on"
            )
        start_page = start_page + batch_size
        batch_size = min(2 * batch_size, _MAX_PAGES_PER_BATCH * endpoint.connections)


def refetch_gaps(
    spark: SparkSession,
    data_dir: str,
    endpoint: Endpoint,
    pull_id: int,
    page_size: int = PAGE_SIZE,
) -> None:
    """Refetch pages that have no valid response, and resume the pull if it is incomplete."""
    stored_pages = read_input(spark, data_dir, "order_pages").filter(
        f"pull_id = {pull_id}"
    )
    gaps = materialize(landing.page_gaps(stored_pages, page_size))
    stride = _STRETCH * page_size
    chunk_starts_sql = f"sequence(first_range_start, last_range_start, {stride})"
    offsets_sql = f"sequence(start, least(start + {stride - page_size}, last_range_start), {page_size})"
    pages_to_fetch = (
        gaps.filter("NOT open_ended")
        .selectExpr("*", f"explode({chunk_starts_sql}) AS start")
        .repartition("start")
        .selectExpr("pull_id", f"explode({offsets_sql}) AS range_start")
    )
    append_to_input(
        _fetch_pages(pages_to_fetch, endpoint, page_size), data_dir, "order_pages"
    )
    if open_ended_gap := gaps.filter("open_ended").first():
        first_page = open_ended_gap.first_range_start // page_size
        pull_orders(spark, data_dir, endpoint, pull_id, page_size, first_page)


def pull_rates(dates: DataFrame, data_dir: str, endpoint: Endpoint) -> None:
    """Fetch rates for each `fx_date` and append the responses to `fx_responses`."""
    _require_endpoint_placeholder(endpoint, "fx_date")
    responses = fetch_responses(dates, endpoint).selectExpr(
        "*", "xxhash64(fx_date, fetched_at) AS response_id", "fx_date AS requested_date"
    )
    append_to_input(responses, data_dir, "fx_responses")


def _fetch_pages(
    pages_to_fetch: DataFrame, endpoint: Endpoint, page_size: int
) -> DataFrame:
    _require_endpoint_placeholder(endpoint, "range_start")
    requests = pages_to_fetch.selectExpr(
        "*", f"range_start + {page_size - 1} AS range_end"
    )
    return fetch_responses(requests, endpoint).selectExpr(
        "*",
        "xxhash64(pull_id, range_start, fetched_at) AS page_id",
        "try_cast(substring_index(content_range, '/', -1) AS bigint) AS source_total",
    )


def _require_endpoint_placeholder(endpoint: Endpoint, column: str) -> None:
    if not endpoint.uses(column):
        raise ValueError(
            f"The endpoint's URL or one of its headers must contain {{{column}}}"
        )
