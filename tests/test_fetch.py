"""Tests for fetching on the executors, using a mock HTTP session."""

import json
from types import SimpleNamespace

import pytest
import requests

from gridlake.errors import DataQualityError
from gridlake.plans.etl.fetch import fetch
from gridlake.schemas import RESPONSE
from gridlake.sources.provider import (
    HttpProvider,
    RecordedProvider,
    plan_requests,
    zone_frame,
)
from tests.rows import at, frame, records, response, tuples

# Dummy credential, used only in tests.
TOKEN = "made-up-token"


def make_mock_provider(**options) -> HttpProvider:
    """Build a provider that echoes requests. Zone SLOW times out; BUSY is rate-limited once."""
    token = TOKEN

    class EchoSession(requests.Session):
        def __init__(self):
            super().__init__()
            self.asked = []

        def get(self, url, *, headers, timeout, allow_redirects):
            self.asked.append(url)
            if "SLOW" in url:
                raise requests.Timeout
            echo = {
                "headers": headers,
                "timeout": timeout,
                "redirects": allow_redirects,
            }
            content = {"FR": {}, "DE": {}} if url.endswith("/zones") else echo
            status = 429 if "BUSY" in url and self.asked.count(url) == 1 else 200
            status = status if headers == {"auth-token": token} else 401
            return SimpleNamespace(
                status_code=status, content=json.dumps(content).encode()
            )

    return HttpProvider(
        "https://provider.test/v1/", token, open_session=EchoSession, **options
    )


def test_fetches_both_signals_per_zone_and_redacts_token(spark, lake):
    zones_df = zone_frame(spark, ["IT NO", "IT NO"])
    responses = records(
        fetch(lake, make_mock_provider(connections=2), zones_df, stamp=at(1)).orderBy(
            "signal"
        )
    )
    query = "history?zone=IT+NO&temporalGranularity=hourly"
    assert [
        (row["source_url"], row["status"], row["fetched_at"]) for row in responses
    ] == [
        (f"https://provider.test/v1/electricity-flows/{query}", 200, at(1)),
        (f"https://provider.test/v1/electricity-mix/{query}", 200, at(1)),
        ("https://provider.test/v1/zones", 200, at(1)),
    ]
    expected_body = {
        "headers": {"auth-token": "***"},
        "timeout": 30,
        "redirects": False,
    }
    assert json.loads(responses[0]["body"]) == expected_body
    assert len({row["response_id"] for row in responses}) == 3


def test_token_is_not_exposed_in_query_plan_or_repr(spark, capsys):
    make_mock_provider().answer(plan_requests(zone_frame(spark, ["FR"]))).explain(True)
    assert TOKEN not in capsys.readouterr().out + repr(make_mock_provider())


@pytest.mark.parametrize(("retries", "busy_status"), [(0, 429), (2, 200)])
def test_failed_requests_are_recorded_and_retried_when_configured(
    spark, lake, retries, busy_status
):
    provider = make_mock_provider(connections=1, retries=retries, backoff_seconds=0)
    responses_df = fetch(lake, provider, zone_frame(spark, ["BUSY", "SLOW"])).filter(
        "signal = 'mix'"
    )
    assert tuples(responses_df, "zone", "status") == [
        ("BUSY", busy_status),
        ("SLOW", None),
    ]


def test_all_listed_zones_are_fetched_by_default(lake):
    responses_df = fetch(lake, make_mock_provider(connections=1)).filter(
        "signal = 'flows'"
    )
    assert tuples(responses_df, "zone") == [("DE",), ("FR",)]


def test_fetching_all_zones_raises_when_zone_listing_fails(spark, lake):
    responses_df = frame(spark, RESPONSE, [response(1, "zones", None, 0, None, 500)])
    with pytest.raises(DataQualityError, match="listed no zones"):
        fetch(lake, RecordedProvider(responses_df))


def test_restarted_run_reuses_stored_responses(spark, lake):
    def make_recorded_provider(text):
        return RecordedProvider(
            frame(spark, RESPONSE, [response(1, "mix", "FR", 0, text)])
        )

    zones_df = zone_frame(spark, ["FR"])
    fetch(lake, make_recorded_provider("first"), zones_df, run_id="nightly")
    responses_df = fetch(
        lake, make_recorded_provider("second"), zones_df, run_id="nightly"
    )
    assert tuples(responses_df, "signal", "body") == [
        ("flows", None),
        ("mix", "first"),
        ("zones", None),
    ]
