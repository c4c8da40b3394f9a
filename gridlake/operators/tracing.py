"""Flow tracing: attribute each zone's supply, including its imports, to generation sources.

Under proportional sharing, a zone's exports have the same source mix as its supply. That gives one
linear equation per zone and one linear system per timestamp, which may contain cycles. A zone with
no generation has no equation, and imports from it are attributed to `unknown`.

Fixed-point iteration propagates generation one hop at a time and converges quickly for most zones.
It stalls in cycles whose flows far exceed their generation, so the remaining zones are solved by
Gaussian elimination, which is exact and always terminates.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.energy import generation, row_total
from gridlake.operators.groups import (
    MAX_ROWS_PER_TASK,
    has_rows,
    join_group_summary,
    split_by_group_size,
)
from gridlake.runtime import LoopState, materialize
from gridlake.schemas import SOURCES

# A zone has converged once at most this fraction of its supply is untraced.
_UNTRACED_TOLERANCE = 1e-11
_SWEEPS_PER_PASS, _SWEEPS_PER_CHECK = 3, 16
# Keep iterating while the residual halves in at least this fraction of the unconverged zones.
_MIN_PROGRESS_RATIO = 0.1
# Number of dense solver steps that take as long as one sparse elimination step.
_DENSE_SPEEDUP = 1_000

_HOUR = ["zone", "datetime"]
_SUPPLIER_HOUR = ["flow_zone", "datetime"]
_AMOUNT_COLUMNS = ("power_mw", *SOURCES)


def trace_supply(
    generation_df: DataFrame, imports: DataFrame, max_task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the supply in MW by source for each zone and timestamp in `generation_df`.

    Args:
        generation_df: zone, datetime and the ten sources, all non-negative with a positive total.
        imports: zone, datetime, flow_zone and a positive power_mw.
        max_task_rows: Timestamps with at most this many rows are solved in parallel, each within
            one task. Larger ones are reduced with distributed joins until they fit this limit.
    """
    terms = materialize(generation_df.unionByName(imports, allowMissingColumns=True))
    small_groups, large_groups = split_by_group_size(terms, ["datetime"], max_task_rows)
    if large_groups is None:
        return _solve_in_tasks(small_groups)
    converged, remaining_terms = _propagate_by_joins(
        materialize(large_groups), max_task_rows
    )
    eliminated = _eliminate_by_joins(materialize(remaining_terms), max_task_rows)
    return _solve_in_tasks(small_groups).unionByName(converged).unionByName(eliminated)


def _solve_in_tasks(terms: DataFrame) -> DataFrame:
    schema = terms.select(*_HOUR, *SOURCES).schema
    return terms.groupBy("datetime").applyInArrow(_trace_instant, schema)


def _propagate_by_joins(
    terms: DataFrame, max_task_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Iterate with joins and return the converged zones' supply and the remaining equation terms.

    In the remaining terms, imports from converged zones count as the importer's own generation.
    """
    generation_df = terms.filter("flow_zone IS NULL").select(*_HOUR, *SOURCES)
    imports = terms.filter("flow_zone IS NOT NULL").drop(*SOURCES)
    residual = 1 - generation() / F.col("supply")
    is_converged = residual <= _UNTRACED_TOLERANCE

    def should_continue(traced: DataFrame) -> bool:
        progress_ratio = F.avg((2 * residual <= F.col("untraced_before")).cast("int"))
        by_timestamp = traced.filter(~is_converged).groupBy("datetime")
        checks = by_timestamp.agg(
            (F.sum("terms") > max_task_rows) & (progress_ratio >= _MIN_PROGRESS_RATIO)
        )
        return has_rows(checks.toDF("datetime", "worth_it").filter("worth_it"))

    def run_iterations(traced: DataFrame) -> DataFrame:
        prev_residuals = traced.select(*_HOUR, residual.alias("untraced_before"))
        for _ in range(_SWEEPS_PER_PASS):
            traced = _compute_supply(generation_df, imports, traced)
        return traced.join(prev_residuals, _HOUR)

    state = LoopState()
    initial = generation_df.withColumns(
        {"supply": generation(), **dict.fromkeys(SOURCES, F.lit(0.0))}
    )
    traced = state.advance(run_iterations(initial))
    while should_continue(traced):
        traced = state.advance(run_iterations(traced))

    unconverged = traced.filter(~is_converged).select(*_HOUR)
    converged_supply = traced.withColumns(
        {name: F.col(name) * is_converged.cast("int") for name in SOURCES}
    )
    pending_imports = imports.join(unconverged, _HOUR, "semi")
    constant_terms = _compute_supply(
        generation_df.join(unconverged, _HOUR, "semi"),
        pending_imports,
        converged_supply,
    )
    coupling_terms = pending_imports.join(
        unconverged.toDF(*_SUPPLIER_HOUR), _SUPPLIER_HOUR, "semi"
    )
    remaining_terms = constant_terms.select(generation_df.columns).unionByName(
        coupling_terms, allowMissingColumns=True
    )
    return traced.filter(is_converged).select(generation_df.columns), remaining_terms


def _eliminate_by_joins(terms: DataFrame, max_task_rows: int) -> DataFrame:
    """Eliminate zones until each timestamp fits in one task, then solve and back-substitute."""
    supply_totals, eliminated = _totals(terms), []
    while (
        large_groups := split_by_group_size(terms, ["datetime"], max_task_rows)[1]
    ) is not None:
        shares = materialize(
            _normalize_terms(
                large_groups.join(_higher_degree_zones(large_groups), _HOUR, "anti")
            )
        )
        terms = materialize(_substitute(terms.join(shares, _HOUR, "anti"), shares))
        eliminated.append(shares)

    solved = materialize(terms.limit(0).unionByName(_solve_in_tasks(terms), True))
    solved_shares = _normalize_terms(solved)
    state = LoopState()
    for shares in reversed(eliminated):
        solved_shares = state.advance(
            solved_shares.unionByName(_substitute(shares, solved_shares))
        )
    mw_cols = ((F.col(name) * F.col("total")).alias(name) for name in SOURCES)
    return solved_shares.join(supply_totals, _HOUR).select(*_HOUR, *mw_cols)


def _higher_degree_zones(terms: DataFrame) -> DataFrame:
    """Return each edge's higher-degree endpoint. The remaining zones form an independent set."""
    edges = terms.filter("flow_zone <> zone").select(*_HOUR, "flow_zone")
    endpoints = edges.withColumn("end", F.explode(F.array("zone", "flow_zone")))
    with_degrees = join_group_summary(
        endpoints, endpoints.groupBy("end", "datetime").count(), ["end", "datetime"]
    )
    max_degree_zone = F.max(F.struct("count", F.xxhash64("end"), "end"))["end"].alias(
        "busier"
    )
    return (
        with_degrees.groupBy(edges.columns)
        .agg(max_degree_zone)
        .select("busier", "datetime")
        .toDF(*_HOUR)
    )


def _totals(terms: DataFrame) -> DataFrame:
    return terms.groupBy(*_HOUR).agg(F.sum(row_total(_AMOUNT_COLUMNS)).alias("total"))


def _normalize_terms(terms: DataFrame) -> DataFrame:
    """Scale each zone's terms to sum to one, dropping self-loops, which do not affect shares."""
    terms = terms.filter("NOT flow_zone <=> zone")
    normalized_cols = {name: F.col(name) / F.col("total") for name in _AMOUNT_COLUMNS}
    return (
        join_group_summary(terms, _totals(terms), _HOUR)
        .withColumns(normalized_cols)
        .drop("total")
    )


def _substitute(terms: DataFrame, shares: DataFrame) -> DataFrame:
    """Replace each import from a zone in `shares` with the components of that zone's supply."""
    components = shares.select(*_HOUR, F.struct("flow_zone", *_AMOUNT_COLUMNS)).toDF(
        *_SUPPLIER_HOUR, "part"
    )
    component = F.col("part")
    replacements = {
        name: F.col("power_mw") * component[name] for name in _AMOUNT_COLUMNS
    }
    replacements["flow_zone"] = component["flow_zone"]
    return (
        terms.join(components, _SUPPLIER_HOUR, "left")
        .withColumns(
            {
                name: F.nvl2(component, value, F.col(name))
                for name, value in replacements.items()
            }
        )
        .groupBy(*_HOUR, "flow_zone")
        .agg(*(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS))
    )


def _compute_supply(
    generation_df: DataFrame, imports: DataFrame, traced: DataFrame
) -> DataFrame:
    """Sum each zone's generation and imports by source, using the supplier mixes in `traced`."""
    suppliers = traced.withColumnRenamed("zone", "flow_zone")
    imported_mw_cols = [
        F.col("power_mw")
        * F.coalesce(F.col(name) / F.col("supply"), F.lit(int(name == "unknown")))
        for name in SOURCES
    ]
    imports_with_mix = imports.join(suppliers, _SUPPLIER_HOUR, "left")
    sum_exprs = (F.sum(name).alias(name) for name in (*SOURCES, "supply"))
    return (
        generation_df.withColumns({"supply": generation(), "generates": F.lit(True)})
        .union(
            imports_with_mix.select(*_HOUR, *imported_mw_cols, "power_mw", F.lit(False))
        )
        .groupBy(*_HOUR)
        .agg(
            *sum_exprs,
            F.max("generates").alias("generates"),
            F.count("*").alias("terms"),
        )
        .filter("generates")
    )


def _trace_instant(terms: pa.Table) -> pa.Table:
    is_import = pc.is_valid(terms["flow_zone"])
    generation_rows = terms.filter(pc.invert(is_import))
    zones = generation_rows["zone"].combine_chunks()
    imports = terms.filter(pc.and_(is_import, pc.is_in(terms["zone"], zones)))

    importer_idx = pc.index_in(imports["zone"], zones).to_numpy()
    supplier_idx = pc.index_in(imports["flow_zone"], zones).fill_null(-1).to_numpy()
    mw = imports["power_mw"].to_numpy()
    has_supplier = supplier_idx >= 0
    rhs = np.column_stack([generation_rows[source].to_numpy() for source in SOURCES])
    np.add.at(
        rhs[:, SOURCES.index("unknown")], importer_idx[~has_supplier], mw[~has_supplier]
    )

    solution = _solve(
        rhs, importer_idx[has_supplier], supplier_idx[has_supplier], mw[has_supplier]
    )
    columns = {
        "zone": zones,
        "datetime": generation_rows["datetime"].cast(pa.timestamp("us", "UTC")),
    }
    return pa.table(columns | dict(zip(SOURCES, solution.T)))


def _solve(
    rhs: np.ndarray, importer_idx: np.ndarray, supplier_idx: np.ndarray, mw: np.ndarray
) -> np.ndarray:
    """Solve `x = rhs + W @ x` for import weights `W`; `x` has shape (zones, sources)."""
    total_supply = rhs.sum(axis=1) + np.bincount(importer_idx, mw, len(rhs))
    weights = mw / total_supply[supplier_idx]
    flat_idx = (importer_idx[:, None] * len(SOURCES) + np.arange(len(SOURCES))).ravel()

    def iterate(x: np.ndarray) -> np.ndarray:
        imported = np.bincount(
            flat_idx, (weights[:, None] * x[supplier_idx]).ravel(), rhs.size
        )
        return rhs + imported.reshape(rhs.shape)

    x, residual, is_progressing = rhs, np.ones(len(rhs)), True
    while is_progressing:
        for _ in range(_SWEEPS_PER_CHECK):
            x = iterate(x)
        prev_residual = residual
        residual = 1 - x.sum(axis=1) / total_supply
        unconverged = residual > _UNTRACED_TOLERANCE
        is_progressing = (
            unconverged.any()
            and (2 * residual <= prev_residual)[unconverged].mean()
            >= _MIN_PROGRESS_RATIO
        )

    subgraph_idx = np.cumsum(unconverged) - 1
    edge_mask = unconverged[importer_idx] & unconverged[supplier_idx]
    edges = (
        subgraph_idx[importer_idx[edge_mask]],
        subgraph_idx[supplier_idx[edge_mask]],
        weights[edge_mask],
    )
    x[unconverged] += _eliminate((iterate(x) - x)[unconverged], *edges)
    return x


def _eliminate(
    rhs: np.ndarray,
    importer_idx: np.ndarray,
    supplier_idx: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Solve `x = rhs + W @ x` by sparse elimination of low-degree zones, then a dense solve."""
    x, zones = rhs.copy(), range(len(rhs))
    suppliers = [{} for _ in zones]
    importers = [set() for _ in zones]
    for zone, supplier, share in zip(
        importer_idx.tolist(), supplier_idx.tolist(), weights.tolist()
    ):
        suppliers[zone][supplier] = share
        importers[supplier].add(zone)

    def estimate_cost(zone: int) -> int:
        return (len(suppliers[zone]) + 1) * (len(importers[zone]) + 1)

    queue = sorted((estimate_cost(zone), zone) for zone in zones)
    eliminated = []
    while queue and queue[0][0] * _DENSE_SPEEDUP < len(queue) ** 2:
        queued_cost, zone = heapq.heappop(queue)
        if estimate_cost(zone) > queued_cost:
            heapq.heappush(queue, (estimate_cost(zone), zone))
            continue
        scale = 1 / (1 - suppliers[zone].pop(zone, 0.0))
        x[zone] *= scale
        suppliers[zone] = {
            supplier: share * scale for supplier, share in suppliers[zone].items()
        }
        for importer in importers[zone] - {zone}:
            import_share = suppliers[importer].pop(zone)
            x[importer] += import_share * x[zone]
            for supplier, share in suppliers[zone].items():
                suppliers[importer][supplier] = (
                    suppliers[importer].get(supplier, 0.0) + import_share * share
                )
                importers[supplier].add(importer)
        for supplier in suppliers[zone]:
            importers[supplier].remove(zone)
        eliminated.append(zone)

    remaining_zones = sorted(zone for _, zone in queue)
    coefficients = np.eye(len(remaining_zones))
    for row, zone in zip(coefficients, remaining_zones):
        row[np.searchsorted(remaining_zones, list(suppliers[zone]))] -= list(
            suppliers[zone].values()
        )
    x[remaining_zones] = np.linalg.solve(coefficients, x[remaining_zones])
    for zone in reversed(eliminated):
        x[zone] += list(suppliers[zone].values()) @ x[list(suppliers[zone])]
    return x
