"""Connected components and the interaction groups of runs, against plain searches."""

from __future__ import annotations

import random
from math import comb

import pytest

from genefold.operators.components import connected_components
from genefold.plans.networks import interaction_groups, linking_genes


def reachable(nodes, links):
    """The smallest node reachable from each node."""
    found = {}
    for start in nodes:
        seen, todo = {start}, [start]
        while todo:
            at = todo.pop()
            for a, b in links:
                for x, y in ((a, b), (b, a)):
                    if x == at and y not in seen:
                        seen.add(y)
                        todo.append(y)
        found[start] = seen
    return found


def test_components_equal_a_plain_search(spark):
    pick = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 140)]
    links = [(pick.randrange(60), pick.randrange(60)) for _ in range(45)] + chain + [(200, 200), (None, 3), (7, None)]
    got = connected_components(spark.createDataFrame(links + links[:5], "a int, b int"), "a", "b").collect()
    real = [x for x in links if None not in x]
    expected = {n: min(s) for n, s in reachable({n for x in real for n in x}, real).items()}
    assert len(got) == len(expected)
    assert {r.node: r.component for r in got} == expected


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a int, b int"), "a", "b").count() == 0


def test_groups_stay_within_their_run(spark):
    pick = random.Random(5)
    names = [f"g{i:02d}" for i in range(30)]
    links = [(pick.choice(names), pick.choice(names)) for _ in range(40)]
    links += [(b, a) for a, b in links[:6]] + [("g01", "g01"), ("g02", "elsewhere")]
    runs = {run: sorted(pick.sample(names, size)) for run, size in ((1, 30), (2, 12), (3, 1), (4, 15))}
    genes = spark.createDataFrame([(r, g) for r, gs in runs.items() for g in gs], "run_id long, ensembl_id string")
    interactions = spark.createDataFrame([(i, *x) for i, x in enumerate(links)], "interaction_id long, gene_a string, gene_b string")
    got = {(r.run_id, r.ensembl_id): (r.group_id, r.group_size, r.partners) for r in interaction_groups(genes, interactions).collect()}
    expected = {}
    for run, held in runs.items():
        inside = [(a, b) for a, b in links if a != b and a in held and b in held]
        for gene, group in reachable(held, inside).items():
            beside = {b if a == gene else a for a, b in inside if gene in (a, b)}
            expected[run, gene] = (min(group), len(group), len(beside))
    assert got == expected


def test_linking_genes_equal_a_plain_count(spark):
    pick = random.Random(6)
    names = [f"g{i:02d}" for i in range(25)]
    links = [(pick.choice(names), pick.choice(names)) for _ in range(60)]
    runs = {1: names[:8], 2: names[5:20] + ["unlinked"], 3: ["unlinked"], 4: names}
    partners = {g: {b for a, b in links + [x[::-1] for x in links] if a == g and b != g} for g in names}
    network = [g for g in names if partners[g]]
    expected = {}
    for run, held in runs.items():
        for gene in set(network) - set(held):
            k, n, degree, others = len(partners[gene] & set(held)), len(set(held) & set(network)), len(partners[gene]), len(network) - 1
            if k:
                tail = sum(comb(n, i) * comb(others - n, degree - i) for i in range(k, min(n, degree) + 1)) / comb(others, degree)
                expected[run, gene] = (k, n, degree, len(network), pytest.approx(tail))
    genes = spark.createDataFrame([(r, g) for r, gs in runs.items() for g in gs], "run_id long, ensembl_id string")
    # Repeated and reversed records and self-loops change nothing.
    for records in (links, links + [x[::-1] for x in links] + [("g01", "g01"), ("new", "new")]):
        interactions = spark.createDataFrame([(i, *x) for i, x in enumerate(records)], "interaction_id long, gene_a string, gene_b string")
        got = {(r.run_id, r.ensembl_id): tuple(r)[2:7] for r in linking_genes(genes, interactions).collect()}
        assert got == expected
