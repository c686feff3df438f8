"""Genes around a gene, against a comparison of all genes."""

from __future__ import annotations

import random

from genefold.plans.neighbourhood import STRETCH, neighbours

SCHEMA = "ensembl_id string, dataset string, chromosome string, start long, `end` long"


def plain(genes):
    """Each gene's overlapping, previous and next genes and the gaps to them."""
    out = {}
    for name, dataset, chromosome, a, b in genes:
        low, high = min(a, b), max(a, b)
        others = [(o, min(x, y), max(x, y)) for o, d, c, x, y in genes if (d, c) == (dataset, chromosome) and o != name]
        before = min(((low - h - 1, o) for o, _, h in others if h < low), default=(None, None))
        after = min(((x - high - 1, o) for o, x, _ in others if x > high), default=(None, None))
        out[name] = (sorted(o for o, x, h in others if x <= high and h >= low), *before[::-1], *after[::-1])
    return out


def test_neighbours_equal_a_comparison_of_all_genes(spark):
    pick = random.Random(3)
    genes = []
    for i in range(150):
        start = pick.randrange(1, 12 * STRETCH)
        length = pick.choice([0, 5, 3000, STRETCH, 4 * STRETCH])
        ends = [start, start + length][:: pick.choice([1, -1])]
        genes.append((f"g{i:03d}", pick.choice(["human", "mouse"]), pick.choice(["1", "2", "X"]), *ends))
    # Equal places, genes that touch, genes on the edge of a stretch, and one far away from all others.
    edge = 20 * STRETCH
    genes += [("same1", "human", "1", edge, edge + 9), ("same2", "human", "1", edge + 9, edge), ("touch", "human", "1", edge + 10, edge + 20),
              ("edge", "human", "1", edge - 5, edge - 1), ("far", "human", "1", 90 * STRETCH, 91 * STRETCH), ("alone", "human", "MT", 1, 1)]
    got = neighbours(spark.createDataFrame(genes, SCHEMA)).collect()
    assert len(got) == len(genes)
    assert {r.ensembl_id: tuple(r)[1:] for r in got} == plain(genes)


def test_no_genes_have_no_neighbours(spark):
    assert neighbours(spark.createDataFrame([], SCHEMA)).count() == 0
