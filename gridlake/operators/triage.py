"""Validation of provider responses before they are landed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.errors import DataQualityError
from gridlake.functions import documents as json
from gridlake.functions.times import utc_date
from gridlake.schemas import ZONE_LISTING

ACCEPTED = "accepted"
HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429


def has_failed() -> Column:
    """Return whether a request timed out or received a non-200 status."""
    return ~F.col("status").eqNullSafe(HTTP_OK)


def is_rate_limited() -> Column:
    """Return whether a request was rate limited (HTTP 429)."""
    return F.col("status").eqNullSafe(HTTP_TOO_MANY_REQUESTS)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body once and add the validation results.

    Adds `parsed`, the `parse_wrapped_json` result for a valid JSON body with status 200;
    `history_records`, the length of an accepted history array; `ingestion_date`; and `outcome`,
    which is `accepted` or the first of `no_response`, `http_error`, `not_json`, `not_object` and
    `no_history` that applies. Zone listings do not require a history array.
    """
    json.allow_duplicate_json_keys(responses.sparkSession)
    requires_history = F.col("signal") != ZONE_LISTING
    parsed = json.parse_wrapped_json(F.when(~has_failed(), F.col("body")))
    record_count = F.when(
        requires_history, json.array_length(F.col("parsed"), ".history")
    )
    outcome = (
        F.when(F.col("status").isNull(), "no_response")
        .when(has_failed(), "http_error")
        .when(F.col("parsed").isNull(), "not_json")
        .when(json.field_names(F.col("parsed")).isNull(), "not_object")
        .when(requires_history & F.col("history_records").isNull(), "no_history")
        .otherwise(ACCEPTED)
    )
    return (
        responses.withColumn("parsed", json.pushdown_barrier(parsed))
        .withColumn("history_records", record_count)
        .withColumns({"outcome": outcome, "ingestion_date": utc_date("fetched_at")})
    )


def is_accepted() -> Column:
    """Return whether a validated response passed every check."""
    return F.col("outcome") == ACCEPTED


def accepted(responses: DataFrame, signal: str) -> DataFrame:
    """Return the accepted responses for `signal`. Bodies of other signals are not parsed."""
    is_candidate = (F.col("signal") == signal) & (F.col("status") == HTTP_OK)
    return validate_responses(responses.filter(is_candidate)).filter(is_accepted())


def rejected(validated_responses: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with `outcome` renamed to `reason`."""
    return validated_responses.filter(~is_accepted()).withColumnRenamed(
        "outcome", "reason"
    )


def require_empty(invalid_rows: DataFrame, message: str) -> None:
    """Raise `DataQualityError` with a sample row if `invalid_rows` is not empty."""
    sample_row = invalid_rows.first()
    if sample_row is not None:
        raise DataQualityError(f"{message}, for example {sample_row.asDict()}")
