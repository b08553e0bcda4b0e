"""Test graph algorithms and response network reports against pure Python references."""

import json
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest

from tests.support.compare import select, collect_tuples
from tests.support.frames import create_df
from topicstream.operators.graph.communities import find_communities
from topicstream.operators.graph.components import connected_components
from topicstream.operators.graph.coverage import greedy_cover
from topicstream.operators.graph.distances import find_nearest_seed
from topicstream.operators.graph.pagerank import pagerank
from topicstream.operators.graph.roots import find_roots
from topicstream.plans import jobs, network

EDGES_SQL = """
SELECT {graph} AS graph, user_id, parent_user_id, count(DISTINCT message_id) AS weight
FROM {records} WHERE user_id <> parent_user_id GROUP BY ALL
"""


def reference_pagerank(
    edges: dict[tuple[int, int], int], iterations: int
) -> dict[int, float]:
    nodes = {node for edge in edges for node in edge}
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(ranks[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in edges.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return ranks


def reference_max_coverage(
    sets: dict[int, set[int]], max_sets: int
) -> list[tuple[int, int]]:
    covered, selected = set(), []
    for _ in range(max_sets):
        best = max(sorted(sets), key=lambda owner: len(sets[owner] - covered))
        if gain := len(sets[best] - covered):
            selected.append((best, gain))
            covered |= sets[best]
    return selected


def modularity(edges: set[tuple[int, int]], membership: dict[int, int]) -> float:
    internal_edges = sum(
        membership[first] == membership[second] for first, second in edges
    )
    volumes = Counter(membership[node] for edge in edges for node in edge)
    return internal_edges / len(edges) - sum(
        (v / (2 * len(edges))) ** 2 for v in volumes.values()
    )


def load_graphs(data_dir: str, graph: str = "0", table: str = "messages") -> dict:
    graphs = defaultdict(dict)
    for row in select(data_dir, EDGES_SQL.format(graph=graph, records=table)):
        graphs[row["graph"]][row["user_id"], row["parent_user_id"]] = row["weight"]
    return graphs


def test_author_influence_matches_reference_pagerank(spark, awkward_dir):
    actual = dict(collect_tuples(network.author_influence_rank(spark, awkward_dir)))
    assert actual == pytest.approx(
        reference_pagerank(load_graphs(awkward_dir)[0], 20), rel=1e-9
    )


def test_pagerank_matches_reference_when_hub_exceeds_edges_per_task(spark):
    edges = {(0, n): n for n in range(1, 30)} | {(n, n // 2): 1 for n in range(1, 20)}
    schema = "graph int, source bigint, target bigint, weight bigint"
    edges_df = create_df(
        spark, schema, [(1, *edge, weight) for edge, weight in edges.items()]
    )
    ranks_df = pagerank(edges_df, iterations=3, edges_per_task=20).drop("graph")
    assert dict(collect_tuples(ranks_df)) == pytest.approx(
        reference_pagerank(edges, 3), rel=1e-9
    )


def test_pagerank_is_computed_per_topic(spark, awkward_dir):
    expected = {
        (topic, account): rank
        for topic, edges in load_graphs(
            awkward_dir, "subreddit", "matched_records"
        ).items()
        for account, rank in reference_pagerank(edges, 10).items()
    }
    actual = collect_tuples(network.topic_influence_rank(spark, awkward_dir))
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected, rel=1e-9)


def test_archives_to_influencers_returns_top_accounts_per_topic(spark, sample_dir):
    query = """
        SELECT message_id, user_id, followers, CASE WHEN matched THEN label END AS topic, payload
        FROM line_numbers JOIN parsed_message_lines USING (line_id, text)
        LEFT JOIN stream_classify_job USING (line_id)
        WHERE message_id IS NOT NULL
    """
    edges = defaultdict(set)
    responses = defaultdict(set)
    authored_ids = defaultdict(set)
    follower_counts = defaultdict(set)
    for message_id, user, followers, topic, payload in map(
        dict.values, select(sample_dir, query)
    ):
        fields = json.loads(payload)
        if reshared := fields.get("retweeted_status"):
            kind, parent, author = (
                "reshare",
                reshared["id"],
                (reshared.get("user") or {}).get("id"),
            )
        else:
            parent, author = (
                fields.get(f"in_reply_to_{part}_id") for part in ("status", "user")
            )
            kind = "reply"
        responses[kind, parent].add(message_id)
        authored_ids[topic, user].add(message_id)
        follower_counts[user].add(followers)
        if None not in (topic, user, author) and user != author:
            edges[topic, user, author].add(message_id)

    expected = []
    for topic in sorted({topic for topic, *_ in edges}):
        ranks = reference_pagerank(
            {e[1:]: len(ids) for e, ids in edges.items() if e[0] == topic}, 10
        )
        top_users = sorted(ranks, key=lambda user: (-round(ranks[user], 10), user))[:10]
        for position, user in enumerate(top_users, 1):
            max_followers = max(follower_counts[user] - {None}, default=None)
            response_counts = (
                len(
                    {
                        n
                        for msg_id in authored_ids[topic, user]
                        for n in responses[kind, msg_id]
                    }
                )
                for kind in ("reshare", "reply")
            )
            expected.append(
                (
                    topic,
                    position,
                    user,
                    pytest.approx(ranks[user]),
                    max_followers,
                    *response_counts,
                )
            )
    assert (
        expected
        and collect_tuples(jobs.archives_to_influencers(spark, sample_dir)) == expected
    )


def test_influencer_selection_matches_greedy_max_coverage(spark, awkward_dir):
    audiences = defaultdict(set)
    for responder, account in load_graphs(awkward_dir)[0]:
        audiences[account].add(responder)
    accounts, gains = zip(*reference_max_coverage(audiences, 10))
    expected = list(zip(range(1, 11), accounts, gains, accumulate(gains)))
    assert collect_tuples(network.influencer_selection(spark, awkward_dir)) == expected


def test_greedy_cover_selects_by_marginal_gain_not_set_size(spark):
    sets = {owner: set(range(20)) for owner in range(30)} | {
        40: {19, 20},
        41: {21, 22},
        42: {22},
    }
    members_df = create_df(
        spark, "owner int, element int", [(o, e) for o in sets for e in sets[o]]
    )
    assert (
        greedy_cover(members_df, 4)
        == reference_max_coverage(sets, 4)
        == [(0, 20), (41, 2), (40, 1)]
    )


def test_connected_components_handles_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = [(1_000, leaf) for leaf in range(900, 1_000)]
    edges_df = create_df(
        spark, "first int, second int", [*pairwise(chain), *star, *star, (2_000, 2_000)]
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys(range(900, 1_001), 900)
    assert collect_tuples(connected_components(edges_df)) == sorted(expected.items())


def test_find_roots_handles_deep_chain_missing_parent_and_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 300))]
    edge_cases = [
        (400, 999),
        (401, 400),
        (500, 500),
        (600, 601),
        (601, 602),
        (602, 600),
        (603, 602),
    ]
    expected = [(node, 0, node, True) for node in range(300)]
    expected += [(400, 999, 1, False), (401, 999, 2, False)]
    expected += [(node, None, None, None) for node in (500, 600, 601, 602, 603)]
    assert (
        collect_tuples(
            find_roots(create_df(spark, "node int, parent int", chain + edge_cases))
        )
        == expected
    )


def test_nearest_seed_breaks_ties_by_lowest_id_and_handles_long_paths(spark):
    edges = [(1, 10), (2, 10), (2, 11), (99, 1), (30, 2), *pairwise(range(10, 31))]
    seeds_df = create_df(spark, "node int", [(1,), (2,)])
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (10, 1, 1),
        *((n, n - 10, 2) for n in range(11, 31)),
    ]
    assert (
        collect_tuples(
            find_nearest_seed(
                create_df(spark, "source int, target int", edges), seeds_df
            )
        )
        == expected
    )


def test_planted_communities_are_recovered(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    edges = {pair for clique in cliques for pair in combinations(clique, 2)}
    edges |= {(start - 1, start) for start in range(8, 48, 8)}
    communities_df = find_communities(create_df(spark, "first int, second int", edges))
    members = defaultdict(list)
    for node, community in collect_tuples(communities_df.select("node", "community")):
        members[community].append(node)
    assert sorted(members.values()) == [list(clique) for clique in cliques]


def test_sample_communities_meet_modularity_threshold(spark, sample_dir):
    edges = {(min(edge), max(edge)) for edge in load_graphs(sample_dir)[0]}
    actual = collect_tuples(network.author_communities(spark, sample_dir))
    membership = {account: label for account, label, _ in actual}
    assert {row[0]: row[2] for row in actual} == Counter(
        node for edge in edges for node in edge
    )
    assert all(
        membership[label] == label <= account for account, label in membership.items()
    )
    assert modularity(edges, membership) >= 0.3
