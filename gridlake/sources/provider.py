"""Data provider clients that map a DataFrame of requests to a DataFrame of responses."""

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol

import pyarrow as pa
import requests
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gridlake.operators.conform import conform_to_schema
from gridlake.operators.groups import join_group_summary
from gridlake.operators.latest import keep_latest
from gridlake.schemas import RESPONSE, SIGNALS, STRING, ZONE_LISTING, extend

# The provider's API endpoints, the requested granularity and the auth token header.
ENDPOINTS = {
    "mix": "/electricity-mix/history",
    "flows": "/electricity-flows/history",
    "zones": "/zones",
}
GRANULARITY = "hourly"
TOKEN_HEADER = "auth-token"

# No response (None), rate limiting and transient server errors.
_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)

PROVIDER_RESPONSE = extend(RESPONSE, path=STRING, granularity=STRING)


def zone_frame(spark: SparkSession, zone_codes: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a single `zone` column from zone codes."""
    return spark.createDataFrame(
        pa.table({"zone": pa.array(list(zone_codes), pa.string())})
    )


def plan_requests(zones: DataFrame) -> DataFrame:
    """Build mix and flow history requests per distinct `zone`, plus one zone listing request."""
    endpoints = F.create_map(
        *(
            F.lit(text)
            for signal in SIGNALS
            for text in (signal.name, ENDPOINTS[signal.name])
        )
    )
    zone_codes = zones.select("zone").dropna().distinct()
    history_requests = zone_codes.select(
        "zone",
        F.explode(endpoints).alias("signal", "path"),
        F.lit(GRANULARITY).alias("granularity"),
    )
    listing_request = zones.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(ZONE_LISTING).alias("signal"),
        F.lit(ENDPOINTS[ZONE_LISTING]).alias("path"),
    )
    return history_requests.unionByName(listing_request, allowMissingColumns=True)


class Provider(Protocol):
    """Interface for fetching responses to the requests built by `plan_requests`."""

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return one `PROVIDER_RESPONSE` row per request, including failed requests."""


@dataclass(frozen=True)
class RecordedProvider:
    """Replays the latest logged response for each request, without network access."""

    log: DataFrame

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Join requests to their latest responses. Unmatched requests get null response columns."""
        join_keys = ["signal", "zone"]
        latest_df = keep_latest(self.log, join_keys, ["fetched_at", "response_id"])
        # Bodies are far larger than their size on disk suggests, so they are never broadcast.
        return conform_to_schema(
            join_group_summary(requests_df, latest_df.hint("merge"), join_keys),
            PROVIDER_RESPONSE,
        )


@dataclass(frozen=True)
class HttpProvider:
    """Calls the live API from the executors.

    Attributes:
        token: Sent only as a header. Never appears in rows, query plans or logs.
        connections: Number of tasks that send the requests, each with one connection.
        retries: Maximum retries per request after a timeout, rate limit or server error.
        backoff_seconds: Delay before the first retry. Doubles with each subsequent retry.
        open_session: Factory for each task's HTTP session. Override it to configure proxies.
    """

    base_url: str
    token: str = field(repr=False)
    timeout_seconds: float = 30
    connections: int = 16
    retries: int = 0
    backoff_seconds: float = 1
    open_session: Callable[[], requests.Session] = requests.Session

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Fetch responses lazily. Every action calls the API again, so materialize them first."""
        pending_df = conform_to_schema(requests_df, PROVIDER_RESPONSE).repartition(
            self.connections, "signal", "zone"
        )
        responses_df = pending_df.mapInArrow(self._fetch_all, PROVIDER_RESPONSE)
        return responses_df.withColumn(
            "response_id", F.xxhash64("signal", "zone", "fetched_at")
        )

    def _fetch_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(PROVIDER_RESPONSE)
        with self.open_session() as session:
            for batch in batches:
                for request in batch.to_pylist():
                    response_row = request | self._fetch_patiently(session, request)
                    yield pa.RecordBatch.from_pylist([response_row], schema)

    def _fetch_patiently(self, session: requests.Session, request: dict) -> dict:
        response = self._fetch(session, request)
        for retry in range(self.retries):
            if response["status"] not in _RETRYABLE_STATUSES:
                break
            time.sleep(self.backoff_seconds * 2**retry)
            response = self._fetch(session, request)
        return response

    def _fetch(self, session: requests.Session, request: dict) -> dict:
        query_params = {
            "zone": request["zone"],
            "temporalGranularity": request["granularity"],
        }
        endpoint_url = self.base_url.rstrip("/") + request["path"]
        url = requests.Request("GET", endpoint_url, params=query_params).prepare().url
        fetched_at = datetime.now(UTC)
        start_time = time.monotonic()
        try:
            # Following a redirect could leak the token to another host.
            response = session.get(
                url,
                headers={TOKEN_HEADER: self.token},
                timeout=self.timeout_seconds,
                allow_redirects=False,
            )
            status, body = response.status_code, self._body_of(response)
        except requests.RequestException:
            status, body = None, None
        return {
            "source_url": url,
            "fetched_at": fetched_at,
            "duration_ms": int((time.monotonic() - start_time) * 1000),
            "status": status,
            "body": body,
        }

    def _body_of(self, response: requests.Response) -> str:
        """Decode the response body, redacting the token in case an error page includes it."""
        text = response.content.decode("utf-8-sig", errors="replace")
        return text.replace(self.token, "***") if self.token else text
