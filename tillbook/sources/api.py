"""Call an HTTP API from the executors and record every raw response."""

from __future__ import annotations

import tomllib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from time import sleep
from typing import Any
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.scratch import materialize

_RESPONSE_SCHEMA = (
    "fetched_at timestamp_ntz, http_status int, content_range string, payload string"
)


@dataclass(frozen=True)
class Endpoint:
    """API endpoint configuration. `url` and header values are templates over a request's columns.

    At most `connections` requests run concurrently. Connection failures, rate limiting and server
    errors are retried up to `retries` times.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    timeout_seconds: float = 30
    retries: int = 2
    retry_seconds: float = 5

    @classmethod
    def from_file(cls, path: str) -> Endpoint:
        """Load an endpoint from a TOML file, which keeps credentials off the command line."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    def uses(self, column: str) -> bool:
        """Return whether the URL or a header template references the column."""
        return any(
            f"{{{column}}}" in template
            for template in (self.url, *self.headers.values())
        )

    def attempts(self, request: Mapping[str, Any]) -> Iterator[dict[str, Any]]:
        """Send a request with retries, yielding the response to each attempt."""
        for attempt in range(self.retries + 1):
            sleep(self.retry_seconds * attempt)
            response = self._get(request)
            yield response | {"fetched_at": datetime.now(UTC).replace(tzinfo=None)}
            status = response.get("http_status")
            if status is not None and status != 429 and status < 500:
                return

    def _get(self, request: Mapping[str, Any]) -> dict[str, Any]:
        http_request = Request(self.url.format_map(request))
        for name, value in self.headers.items():
            # Credentials must not be forwarded to another host on redirect.
            http_request.add_unredirected_header(name, value.format_map(request))
        try:
            with urlopen(http_request, timeout=self.timeout_seconds) as response:
                # Record every success as 200, including 206 responses to range requests.
                return {
                    "http_status": 200,
                    "content_range": response.headers.get("Content-Range"),
                    "payload": response.read().decode(errors="replace"),
                }
        except HTTPError as error:
            return {"http_status": error.code, "payload": error.reason}
        except (OSError, HTTPException) as error:
            return {"payload": repr(error)}


def fetch_responses(requests_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row of request and response columns per attempt, including failed attempts.

    Responses are materialized eagerly, so actions on the result never call the API again.
    """
    schema = StructType([*requests_df.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                rows = [request | response for response in endpoint.attempts(request)]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    repartitioned_df = requests_df.repartition(
        endpoint.connections, *requests_df.columns
    )
    return materialize(repartitioned_df.mapInArrow(fetch_partition, schema))
