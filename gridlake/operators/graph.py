"""Path and connected component algorithms that run on many graphs in parallel.

An edge list has `src` and `dst` columns, plus `keys` that identify each graph, such as a date.
Each task processes at most about `task_rows` edges. Graphs within that limit are solved locally;
larger ones are contracted or partitioned into regions that exchange labels. All results are exact.
Each iteration is materialized to shared storage to truncate lineage and survive executor loss.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from gridlake.operators.groups import (
    MAX_ROWS_PER_TASK,
    has_rows,
    join_group_summary,
    max_group_size,
)
from gridlake.runtime import IterationLog, materialize, run_concurrently
from gridlake.schemas import LONG, STRING, extend

# Maps (source label, source node, edge weight) to a candidate label for the destination node.
LabelPropagator = Callable[[tuple, str, float | None], tuple]


def connected_components(
    edges: DataFrame, keys: Sequence[str], task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each `node` with its `component` ID (the minimum node) and the component's `size`.

    Edges are treated as undirected. Use a self-loop to include an isolated node.
    """
    contracted_edges, merge_history = _contract_graph(
        materialize(edges), keys, task_rows
    )
    components_df = _find_components_per_key(
        contracted_edges, keys, _local_connected_components
    ).drop("place")
    if not merge_history:
        return components_df
    components_df = _expand_merged_nodes(
        components_df,
        merge_history,
        keys,
        "component",
        F.coalesce("component", "label"),
    )
    return _assign_component_ids(components_df, keys)


def strong_components(
    edges: DataFrame, keys: Sequence[str], task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return `node`, `component` and `size` for strongly connected components of two or more nodes.

    Large graphs are split until each subgraph fits in a task. Each node is labelled with its
    minimum ancestor and minimum descendant in hash order. If the two match, its component is
    resolved; otherwise it can only share a component with nodes that have the same pair of labels.
    """
    edges = materialize(edges.select(*keys, "src", "dst", F.lit(0).alias("part")))
    resolved_dfs = []
    while max_group_size(edges, [*keys, "part"]) > task_rows:
        nodes = _explode_endpoints(edges).select(*keys, "node").distinct()
        seeds = nodes.withColumn("label", _priority("node", len(resolved_dfs)))
        propagate = partial(
            _propagate_labels,
            seeds=seeds,
            keys=keys,
            offer=lambda label, src, weight: label,
        )
        forward_edges = _partition_into_regions(edges, keys, task_rows)
        reversed_edges = forward_edges.withColumns(
            {"src": F.col("dst"), "dst": F.col("src")}
        )
        ancestors_df, descendants_df = run_concurrently(
            edges.sparkSession,
            partial(propagate, forward_edges),
            partial(propagate, reversed_edges),
        )
        nodes = ancestors_df.join(descendants_df, [*keys, "node"]).toDF(
            *keys, "node", "above", "below"
        )
        resolved_nodes = nodes.where("above = below")
        resolved_dfs.append(
            resolved_nodes.select(*keys, "node", F.col("above.node").alias("component"))
        )
        unresolved_nodes = nodes.where("above <> below").withColumn(
            "label", F.xxhash64("above", "below")
        )
        internal_edges = _label_endpoints(edges, unresolved_nodes, keys).where(
            "src_label = dst_label"
        )
        edges = materialize(
            internal_edges.select(*keys, "src", "dst", F.col("src_label").alias("part"))
        )

    components_df = _find_components_per_key(
        edges, [*keys, "part"], _local_strong_components
    ).drop("part", "place")
    if resolved_dfs:
        combined_df = reduce(DataFrame.union, resolved_dfs, components_df.drop("size"))
        components_df = _assign_component_ids(materialize(combined_df), keys)
    return components_df.where("size > 1")


def shortest_paths(
    edges: DataFrame,
    keys: Sequence[str],
    origin: str,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return the distance in `hops` from `origin` to every other reachable `node`.

    `via` is the node's predecessor on a shortest path. Ties are broken by the minimum node.
    """
    edges = _partition_into_regions(edges.select(*keys, "src", "dst"), keys, task_rows)
    initial_label = F.struct(F.lit(0).alias("hops"), F.col("src").alias("via"))
    return _propagate_from_origin(
        origin, initial_label, edges, keys, lambda label, src, _: (label[0] + 1, src)
    )


def widest_paths(
    edges: DataFrame, origin: str, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the `width` of the widest path from `origin` to every other reachable `node`.

    A path's width is its bottleneck: the minimum `capacity` of its edges.
    """
    edges = edges.select("src", "dst", (-F.col("capacity")).alias("weight"))
    initial_label = F.struct(F.lit(float("-inf")).alias("narrowness"))
    partitioned_edges = _partition_into_regions(edges, [], task_rows)
    paths_df = _propagate_from_origin(
        origin,
        initial_label,
        partitioned_edges,
        [],
        lambda label, _, weight: max(label, (weight,)),
    )
    return paths_df.select("node", (-F.col("narrowness")).alias("width"))


def _contract_graph(
    edges: DataFrame, keys: Sequence[str], task_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Merge nodes until every graph fits in a task. Return the remaining edges and merge history.

    Each iteration maps every `node` to a `label`, the node with the lowest hash in its
    neighbourhood. This removes a constant fraction of the nodes, so long chains contract quickly.
    """
    merge_history = []
    while max_group_size(edges, keys) > task_rows:
        min_endpoint = F.least(
            *(_priority(endpoint, len(merge_history)) for endpoint in ("src", "dst"))
        )
        mapping_df = (
            _explode_endpoints(edges)
            .groupBy(*keys, "node")
            .agg(F.min(min_endpoint)["node"].alias("label"))
        )
        merge_history.append(materialize(mapping_df))
        merged_edges = _label_endpoints(edges, merge_history[-1], keys).where(
            "src_label <> dst_label"
        )
        merged_edges = merged_edges.select(*keys, "src_label", "dst_label").toDF(
            *keys, "src", "dst"
        )
        edges = materialize(merged_edges.distinct())
    return edges, merge_history


def _expand_merged_nodes(
    nodes: DataFrame,
    merge_history: list[DataFrame],
    keys: Sequence[str],
    column: str,
    value_expr: Column,
) -> DataFrame:
    """Propagate `column` from contracted nodes back to the original nodes.

    `value_expr` computes a node's value from the `label` it was merged into and from that
    representative's value, which is null if the representative had no remaining edges.
    """
    for mapping_df in reversed(merge_history):
        representatives_df = nodes.select(*keys, F.col("node").alias("label"), column)
        members_df = join_group_summary(
            mapping_df, representatives_df, [*keys, "label"]
        )
        nodes = materialize(members_df.select(*keys, "node", value_expr.alias(column)))
    return nodes


def _partition_into_regions(
    edges: DataFrame, keys: Sequence[str], task_rows: int
) -> DataFrame:
    """Assign each edge to a `region` that fits in a task, so that most paths cross few regions.

    Edges are range-partitioned in the traversal order of the contracted graph, which keeps merged
    nodes adjacent. A high-degree node can span several regions.
    """
    edges = materialize(edges.withColumn("region", F.lit(0)))
    contracted_edges, merge_history = _contract_graph(edges, keys, task_rows)
    if not merge_history:
        return edges
    traversal_df = _find_components_per_key(
        contracted_edges, keys, _local_connected_components
    ).withColumn("place", F.array("place"))
    position_expr = F.array_append(F.coalesce("place", F.array()), F.xxhash64("label"))
    positions_df = _expand_merged_nodes(
        traversal_df, merge_history, keys, "place", position_expr
    ).toDF(*keys, "src", "place")
    partitioned_edges = edges.join(positions_df, [*keys, "src"]).repartitionByRange(
        ceil(edges.count() / task_rows), *keys, "place", "src", "dst"
    )
    return materialize(
        partitioned_edges.withColumn("region", F.spark_partition_id()).drop("place")
    )


def _propagate_from_origin(
    origin: str,
    initial_label: Column,
    edges: DataFrame,
    keys: Sequence[str],
    offer: LabelPropagator,
) -> DataFrame:
    seeds = (
        edges.where(F.col("src") == origin)
        .select(*keys, "src", initial_label)
        .distinct()
    )
    labels_df = _propagate_labels(
        edges, seeds.toDF(*keys, "node", "label"), keys, offer
    )
    return labels_df.where(F.col("node") != origin).select(*keys, "node", "label.*")


def _propagate_labels(
    edges: DataFrame, seeds: DataFrame, keys: Sequence[str], offer: LabelPropagator
) -> DataFrame:
    """Propagate labels along edges until every reachable `node` has its minimum `label`.

    In each iteration, every region that received a better label propagates it through all its
    local edges. The iteration count therefore depends on how many regions a path crosses, not on
    its length. Only improved labels are written.
    """
    node_keys = [*keys, "node"]
    region_keys = [*keys, "region"]
    label_log = IterationLog()
    updates_df = label_log.add(seeds.withColumn("found_in", F.lit(-1)))
    label_type = updates_df.schema["label"].dataType
    region_sources_df = edges.select(*region_keys, "src").distinct()

    def get_frontier() -> DataFrame:
        source_updates_df = region_sources_df.join(
            updates_df.withColumnRenamed("node", "src"), [*keys, "src"]
        )
        return source_updates_df.where("region <> found_in").drop("found_in")

    while has_rows(frontier_df := get_frontier()):
        active_df = edges.join(frontier_df, region_keys, "semi").unionByName(
            frontier_df, allowMissingColumns=True
        )
        candidates_df = _solve_per_key(
            active_df,
            region_keys,
            partial(_run_dijkstra, offer),
            node=STRING,
            label=label_type,
        )
        best_df = candidates_df.groupBy(*node_keys).agg(
            F.min(F.struct("label", "region")).alias("best")
        )
        best_df = best_df.select(*node_keys, "best.*").alias("best")
        existing_df = label_log.read().alias("held")
        same_node = [
            F.col(f"best.{name}") == F.col(f"held.{name}") for name in node_keys
        ]
        improved_df = best_df.join(
            existing_df, [*same_node, F.expr("held.label <= best.label")], "anti"
        )
        updates_df = label_log.add(improved_df.withColumnRenamed("region", "found_in"))
    return label_log.read().groupBy(*node_keys).agg(F.min("label").alias("label"))


def _priority(node_col: str, seed: int) -> Column:
    """Return a deterministic pseudorandom sort key for nodes."""
    return F.struct(
        F.xxhash64(node_col, F.lit(seed)).alias("hash"), F.col(node_col).alias("node")
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.withColumn("node", F.explode(F.array("src", "dst")))


def _label_endpoints(
    edges: DataFrame, labels_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for endpoint in ("src", "dst"):
        endpoint_labels_df = labels_df.select(*keys, "node", "label").toDF(
            *keys, endpoint, f"{endpoint}_label"
        )
        edges = edges.join(endpoint_labels_df, [*keys, endpoint])
    return edges


def _assign_component_ids(members_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    component_keys = [*keys, "component"]
    summary_df = members_df.groupBy(*component_keys).agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    joined_df = join_group_summary(members_df, summary_df, component_keys)
    return joined_df.select(*keys, "node", F.col("least").alias("component"), "size")


def _solve_per_key(
    edges: DataFrame,
    keys: Sequence[str],
    solve: Callable[[pa.Table], list],
    **output_types: DataType,
) -> DataFrame:
    """Apply `solve` to each key's edges. It must return one column per entry in `output_types`."""
    schema = extend(edges.select(*keys).schema, **output_types)
    arrow_schema = to_arrow_schema(schema)

    def solve_graph(key, graph):
        result_columns = solve(graph)
        key_columns = [pa.repeat(value, len(result_columns[0])) for value in key]
        return pa.table([*key_columns, *result_columns], schema=arrow_schema)

    return edges.groupBy(*keys).applyInArrow(solve_graph, schema)


def _find_components_per_key(
    edges: DataFrame,
    keys: Sequence[str],
    find_components: Callable[[list, list], list[list[str]]],
) -> DataFrame:
    """Return each `node` with its `component`, component `size` and traversal index (`place`)."""

    def solve(graph: pa.Table) -> list:
        components = find_components(graph["src"].to_pylist(), graph["dst"].to_pylist())
        sizes = np.array([len(component) for component in components])
        component_indices = np.repeat(np.arange(len(components)), sizes)
        component_ids = pa.array(map(min, components)).take(component_indices)
        return [
            list(chain.from_iterable(components)),
            component_ids,
            sizes[component_indices],
            np.arange(len(component_indices)),
        ]

    return _solve_per_key(
        edges, keys, solve, node=STRING, component=STRING, size=LONG, place=LONG
    )


def _build_adjacency(sources: Iterable[str], targets: Iterable) -> dict[str, list]:
    adjacency = defaultdict(list)
    for src, target in zip(sources, targets):
        adjacency[src].append(target)
    return adjacency


def _run_dijkstra(offer: LabelPropagator, rows: pa.Table) -> list:
    """Run multi-source Dijkstra and return the reachable nodes and their minimum labels.

    Rows with a null `dst` are labelled seeds; all other rows are edges.
    """
    seeds = rows.filter(rows["dst"].is_null())
    edges = rows.filter(rows["dst"].is_valid())
    weights = (
        edges["weight"] if "weight" in edges.column_names else pa.nulls(len(edges))
    )
    targets = zip(edges["dst"].to_pylist(), weights.to_pylist())
    adjacency = _build_adjacency(edges["src"].to_pylist(), targets)
    seed_labels = zip(*(field.to_pylist() for field in seeds["label"].flatten()))
    queue = sorted(zip(seed_labels, seeds["src"].to_pylist()))
    min_labels = {}
    while queue:
        label, node = heapq.heappop(queue)
        if node not in min_labels:
            min_labels[node] = label
            for dst, weight in adjacency[node]:
                heapq.heappush(queue, (offer(label, node, weight), dst))
    return [list(min_labels), list(min_labels.values())]


def _collect_reachable_groups(
    start_nodes: Iterable[str], adjacency: dict[str, list[str]]
) -> list[list[str]]:
    """Run a breadth-first search from each unvisited start node, grouping newly visited nodes."""
    groups, visited = [], set()
    for start in start_nodes:
        if start in visited:
            continue
        visited.add(start)
        group = [start]
        for node in group:
            unvisited = set(adjacency[node]) - visited
            visited |= unvisited
            group.extend(unvisited)
        groups.append(group)
    return groups


def _local_connected_components(
    sources: list[str], targets: list[str]
) -> list[list[str]]:
    return _collect_reachable_groups(
        sources, _build_adjacency(sources + targets, targets + sources)
    )


def _local_strong_components(sources: list[str], targets: list[str]) -> list[list[str]]:
    """Run Kosaraju's algorithm: traverse the transposed graph in reverse DFS postorder."""
    adjacency = _build_adjacency(sources, targets)
    visited = set()
    postorder = []
    stack = [(node, False) for node in adjacency]
    while stack:
        node, is_finished = stack.pop()
        if is_finished:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            stack.extend((dst, False) for dst in adjacency[node])
    return _collect_reachable_groups(
        reversed(postorder), _build_adjacency(targets, sources)
    )
