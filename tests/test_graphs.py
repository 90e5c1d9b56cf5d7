"""The graph operators match reference implementations of the standard algorithms."""

import random
from collections import Counter, defaultdict, deque
from datetime import timedelta
from itertools import pairwise

from editpulse.operators import graphs
from editpulse.plans import attention
from editpulse.schemas import LONG, STRING, record
from editpulse.sources import storage
from editpulse.sources.workspace import Workspace
from tests.captures import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

EDGE = record(graph=STRING, source=STRING, target=STRING, weight=LONG)
NODE = record(graph=STRING, node=STRING)


def hop_counts_from(start, edges):
    adjacency = defaultdict(list)
    for graph, source, target, _ in edges:
        adjacency[graph, source].append((graph, target))
    hops, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in adjacency[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def reference_distances(edges, origins):
    return [
        (*node, origin[1], hops)
        for origin in origins
        for node, hops in hop_counts_from(origin, edges).items()
    ]


def reference_components(edges):
    undirected_edges = [edge for edge in edges if edge[1] != edge[2]]
    undirected_edges += [
        (graph, target, source, 1) for graph, source, target, _ in undirected_edges
    ]
    component_by_node = {}
    for start in sorted({edge[:2] for edge in undirected_edges}):
        if start not in component_by_node:
            members = hop_counts_from(start, undirected_edges)
            component_by_node |= dict.fromkeys(members, (start[1], len(members)))
    return [(*node, *component) for node, component in component_by_node.items()]


def reference_page_rank(edges):
    nodes = {
        (graph, endpoint) for graph, *endpoints, _ in edges for endpoint in endpoints
    }
    out_weights = Counter()
    for graph, source, _, weight in edges:
        out_weights[graph, source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for graph, source, target, weight in edges:
            contributions[graph, target] += (
                scores[graph, source] * weight / out_weights[graph, source]
            )
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(*node, score) for node, score in scores.items()]


def make_test_graph(nodes=60, edges=70):
    rng = random.Random(3)
    names = ["", "É", "😀", "～", *map(str, range(nodes))]
    random_edges = [
        ("tangle", *rng.choices(names, k=2), rng.randint(1, 4)) for _ in range(edges)
    ]
    return random_edges + [
        ("pair", "😀", "～", 1),
        ("pair", "～", "😀", 2),
        ("loop", "a", "a", 1),
    ]


def path(length):
    names = random.Random(5).sample(range(10_000), length + 1)
    return [("path", str(source), str(target), 1) for source, target in pairwise(names)]


def test_connected_components_handle_long_paths(spark):
    edges = (
        make_test_graph()
        + path(600)
        + [("star", "hub", str(leaf), 1) for leaf in range(50)]
    )
    actual = graphs.components(make_df(spark, edges, EDGE))
    assert_same_rows(actual, reference_components(edges))


def test_distances_respect_edge_direction(spark):
    edges = make_test_graph(nodes=30) + path(20)
    origins = [edges[0][:2], path(20)[2][:2], ("pair", "～"), ("no edges", "alone")]
    actual = graphs.distances(
        make_df(spark, edges, EDGE), make_df(spark, origins, NODE)
    )
    assert_same_rows(actual, reference_distances(edges, origins))


def test_page_rank_redistributes_dangling_mass_across_graphs(spark):
    edges = make_test_graph() + path(4)
    actual = graphs.page_rank(make_df(spark, edges, EDGE))
    assert_same_rows(actual, reference_page_rank(edges))


def test_salting_high_degree_node_preserves_page_rank(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_LANE", 10)
    edges = [("star", "hub", str(leaf), leaf + 1) for leaf in range(50)] + [
        ("star", "7", "hub", 1)
    ]
    actual = graphs.page_rank(make_df(spark, edges, EDGE))
    assert_same_rows(actual, reference_page_rank(edges))


def test_page_rank_joins_edges_once_per_iteration(spark, monkeypatch, capsys):
    original_save = Workspace.save
    monkeypatch.setattr(
        Workspace, "save", lambda *args: args[1].explain() or original_save(*args)
    )
    graphs.page_rank(make_df(spark, make_test_graph(), EDGE), iterations=5)
    assert capsys.readouterr().out.count("InMemoryTableScan") == 5


def test_distances_on_long_path_limit_checkpoints_and_keep_only_result(
    spark, monkeypatch
):
    save_calls, original_save = [], Workspace.save
    monkeypatch.setattr(
        Workspace,
        "save",
        lambda *args: save_calls.append(args[0]) or original_save(*args),
    )
    origins = make_df(spark, [path(30)[0][:2]], NODE)
    assert graphs.distances(make_df(spark, path(30), EDGE), origins).count() == 31
    assert len(save_calls) <= 15
    assert len(storage.list_child_names(spark, save_calls[0].root, "step-")) == 1


def read_human_edits(capture_dir):
    query = """
        SELECT server_name, user_name, event_time, edit_id, title FROM article_edits
        WHERE NOT bot AND user_name <> ''"""
    return [
        row
        for row in collect_sorted_rows(run_sql(capture_dir, query))
        if None not in row
    ]


def reference_page_transitions(edits):
    return [
        (current[0], previous[4], current[4], 1)
        for previous, current in pairwise(edits)
        if previous[:2] == current[:2] and previous[4] != current[4]
        if current[2] - previous[2] <= timedelta(minutes=30)
    ]


def test_attention_rank_matches_reference(spark, data_dir):
    expected = reference_page_rank(
        reference_page_transitions(read_human_edits(data_dir))
    )
    actual = attention.page_attention_rank(spark, data_dir)
    assert actual.dtypes == [
        ("server_name", "string"),
        ("title", "string"),
        ("score", "double"),
    ]
    assert_same_rows(actual, expected)


def test_attention_spread_matches_reference(spark, data_dir):
    edits = read_human_edits(data_dir)
    counts = Counter((domain, title) for domain, *_, title in edits)
    origins = {}
    for domain, title in sorted(counts, key=lambda page: (-counts[page], page)):
        origins.setdefault(domain, title)
    actual = attention.attention_spread(spark, data_dir)
    assert actual.columns == ["server_name", "title", "origin_title", "hops"]
    assert_same_rows(
        actual, reference_distances(reference_page_transitions(edits), origins.items())
    )
