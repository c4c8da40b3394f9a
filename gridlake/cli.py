"""Command-line interface for scheduled jobs. Run `gridlake --help` to list the commands."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from gridlake.catalog import named_queries
from gridlake.plans.etl.delivery import deliver
from gridlake.plans.etl.fetch import fetch
from gridlake.plans.etl.gate import publish_checked, publish_silver
from gridlake.plans.etl.maintenance import compact, reload_zone
from gridlake.plans.etl.mirroring import repair_mirror
from gridlake.plans.etl.resampling import store_resampled
from gridlake.plans.etl.run import ingest, replay, run
from gridlake.runtime import releasing_scratch
from gridlake.schemas import RESPONSE, SIGNALS
from gridlake.session import build_session
from gridlake.sources.lake import Lake
from gridlake.sources.provider import HttpProvider, zone_frame
from gridlake.streaming.layers import process_new_files

# Read the token from the environment, because command-line arguments are visible to other users.
TOKEN_ENV_VAR = "GRIDLAKE_TOKEN"

_STRICT_FLAG_KWARGS = {
    "action": "store_true",
    "help": "fail on unsound input instead of setting it aside",
}
_CHECKED_FLAG_KWARGS = {
    "action": "store_true",
    "help": "build Gold only from the days that `publish` passes",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Spark is configured as usual, through `spark-submit` or its defaults."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if getattr(options, "base_url", None) and not os.environ.get(TOKEN_ENV_VAR):
        parser.error(f"--base-url needs the provider's token in {TOKEN_ENV_VAR}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridlake").setLevel(logging.INFO)
    with releasing_scratch():
        options.job(options)


def _run(options: Namespace) -> None:
    """Fetch responses, ingest them into Bronze, and update Silver and Gold."""
    lake = _open_lake(options)
    responses = _fetch_responses(lake, options)
    if options.incremental:
        may_be_rerun = bool(options.responses or options.run_id)
        ingest(lake, responses, options.zones, skip_landed=may_be_rerun)
        process_new_files(lake, checked=options.checked)
    else:
        run(
            lake,
            responses,
            options.zones,
            strict=options.strict,
            checked=options.checked,
        )


def _replay(options: Namespace) -> None:
    """Rebuild Silver and Gold from all of Bronze, without fetching."""
    replay(_open_lake(options), strict=options.strict, checked=options.checked)


def _reload(options: Namespace) -> None:
    """Reload one zone's Silver rows from Bronze and rebuild Gold for the affected dates."""
    lake = _open_lake(options)
    lake.zone_names().recover()
    for signal in SIGNALS:
        dates = reload_zone(lake.bronze(signal).read(), lake, signal, options.zone)
        publish_silver(lake, signal, dates, checked=options.checked)


def _compact(options: Namespace) -> None:
    """Remove duplicates and superseded versions from Silver tables after appends."""
    lake = _open_lake(options)
    for signal in SIGNALS:
        compact(lake, signal)


def _publish(options: Namespace) -> None:
    """Rebuild Gold from complete Silver zone-days and quarantine the rest."""
    lake = _open_lake(options)
    lake.zone_names().recover()
    silver = {signal: lake.silver(signal).read() for signal in SIGNALS}
    publish_checked(
        silver, lake.zone_names().read(), lake, dates=None, strict=options.strict
    )


def _deliver(options: Namespace) -> None:
    """Export each history in a response log to its own JSON file, unless already exported."""
    lake = _open_lake(options)
    deliver(_fetch_responses(lake, options), lake, options.output)


def _resample(options: Namespace) -> None:
    """Store all of Bronze as hourly means in MW, regardless of source granularity and unit."""
    lake = _open_lake(options)
    store_resampled({signal: lake.bronze(signal).read() for signal in SIGNALS}, lake)


def _sync(options: Namespace) -> None:
    """Repair the dates on which Parquet Silver differs from its table in --mirror-format."""
    lake = _open_lake(options)
    for signal in SIGNALS:
        repair_mirror(lake, signal)


def _query(options: Namespace) -> None:
    """Run a named query on a folder of input tables and store its result as Parquet."""
    named_queries()[options.name](build_session(), options.data_dir).write.parquet(
        options.output
    )


def _list(_: Namespace) -> None:
    """List the named queries with a one-line summary of each."""
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in named_queries().items()
    }
    print(
        "".join(f"{name:28} {summary}\n" for name, summary in summaries.items()), end=""
    )


def _open_lake(options: Namespace) -> Lake:
    return Lake(build_session(), options.data_root, options.mirror_format)


def _fetch_responses(lake: Lake, options: Namespace) -> DataFrame:
    if options.responses:
        return lake.spark.read.schema(RESPONSE).parquet(options.responses)
    token = os.environ[TOKEN_ENV_VAR]
    provider = HttpProvider(
        options.base_url, token, options.timeout, retries=options.retries
    )
    zones = zone_frame(lake.spark, options.zones) if options.zones else None
    return fetch(lake, provider, zones, run_id=options.run_id, stamp=datetime.now(UTC))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="gridlake", description="Electricity data jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="commands", required=True)

    def add_command(
        name: str, job: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_kwargs = {"help": job.__doc__, "description": job.__doc__}
        subparser = subparsers.add_parser(name, parents=parents, **help_kwargs)
        subparser.set_defaults(job=job)
        return subparser

    lake_parser = ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--data-root", required=True, help="the folder or URI of the lake"
    )
    lake_parser.add_argument(
        "--mirror-format", help="keep each table in this format too: delta"
    )
    gold_parser = ArgumentParser(add_help=False, parents=[lake_parser])
    gold_parser.add_argument("--checked", **_CHECKED_FLAG_KWARGS)
    _add_run_options(add_command("run", _run, gold_parser))
    add_command("replay", _replay, gold_parser).add_argument(
        "--strict", **_STRICT_FLAG_KWARGS
    )
    add_command("reload", _reload, gold_parser).add_argument(
        "--zone", required=True, help="its code"
    )
    add_command("compact", _compact, lake_parser)
    add_command("publish", _publish, lake_parser).add_argument(
        "--strict", **_STRICT_FLAG_KWARGS
    )
    add_command("resample", _resample, lake_parser)
    add_command("sync", _sync, lake_parser)
    _add_deliver_options(add_command("deliver", _deliver, lake_parser))
    _add_query_options(add_command("query", _query))
    add_command("list", _list)
    return parser


def _add_run_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--base-url", help=f"the provider's address; set {TOKEN_ENV_VAR} too"
    )
    source_group.add_argument(
        "--responses", help="a Parquet log of responses to load instead"
    )
    parser.add_argument(
        "--zone",
        dest="zones",
        action="append",
        help="may be repeated; by default all zones",
    )
    parser.add_argument("--timeout", type=float, default=30, help="seconds per request")
    parser.add_argument(
        "--retries", type=int, default=3, help="repeats of a failed request"
    )
    parser.add_argument(
        "--run-id", help="a restart under the same id does not fetch again"
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--incremental", action="store_true", help="read only new Bronze files"
    )
    mode_group.add_argument("--strict", **_STRICT_FLAG_KWARGS)


def _add_deliver_options(parser: ArgumentParser) -> None:
    parser.add_argument("--responses", required=True, help="a Parquet log of responses")
    parser.add_argument(
        "--output", required=True, help="the folder that consumers read"
    )


def _add_query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="as `list` shows it"
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
