"""Treated against untreated expression: a plain computation, constant values, and swapped treatments."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from genefold.plans.expression import treatment_change, valid_cells

COUNTS = "gene_id string, sample_id string, read_count long"
SAMPLES = "sample_id string, experiment_id string, pos int, cell string, dex string"


def tables(spark, swap=False):
    pick = random.Random(6)
    names = ["trt", " Untrt ", "TRT", "untrt", "untrt", "other"]
    turned = {"trt": "untrt", " Untrt ": "trt", "TRT": "untrt", "untrt": "trt", "other": "other"}
    samples = [(f"s{i}", "e", i, None, turned[d] if swap else d) for i, d in enumerate(names)] + [("lone", "f", 1, "c", "trt"), ("zero", "f", 2, "c", "untrt")]
    counts = [(f"g{g}", f"s{s}", pick.randrange(1000)) for g in range(8) for s in range(6) if (g, s) not in {(1, 0), (2, 1), (2, 3), (2, 4)}]
    counts += [("flat", f"s{s}", 0) for s in range(6)] + [("g0", "lone", 5), ("g0", "zero", 0), ("g1", "lone", -3), ("g2", "lone", None)]
    return spark.createDataFrame(counts, COUNTS), spark.createDataFrame(samples, SAMPLES), counts, samples


def changes(spark, swap=False):
    counts, samples, *_ = tables(spark, swap)
    return {(r.experiment_id, r.gene_id): r for r in treatment_change(valid_cells(counts, samples), samples).collect()}


def test_equals_a_plain_computation(spark):
    _, _, counts, samples = tables(spark)
    side = {s[0]: s[4].strip().lower() for s in samples}
    size = {s: sum(c for _, t, c in counts if t == s and c is not None and c >= 0) for s in side}
    got = changes(spark)
    assert {g for e, g in got if e == "f"} == {"g0"}
    for (experiment, gene), r in got.items():
        values = {"trt": [], "untrt": []}
        for g, s, c in counts:
            if g == gene and c is not None and c >= 0 and side[s] in values and (s in ("lone", "zero")) == (experiment == "f"):
                values[side[s]].append(math.log2(1e6 * c / size[s] + 1) if size[s] else 0.0)
        a, b = values["trt"], values["untrt"]
        assert (r.n_trt, r.n_untrt) == (len(a), len(b))
        if a and b:
            assert r.log_fold_change == pytest.approx(statistics.mean(a) - statistics.mean(b))
        else:
            assert r.log_fold_change is None
        if len(a) > 1 and len(b) > 1 and (len(set(a)) > 1 or len(set(b)) > 1):
            error = math.sqrt(statistics.variance(a) / len(a) + statistics.variance(b) / len(b))
            assert r.t == pytest.approx((statistics.mean(a) - statistics.mean(b)) / error)
        else:
            assert r.t is None


def test_swapped_treatments_flip_the_signs(spark):
    one, other = changes(spark), changes(spark, swap=True)
    assert one.keys() == other.keys()
    for key, r in one.items():
        if key[0] == "e":
            s = other[key]
            assert (r.n_trt, r.n_untrt) == (s.n_untrt, s.n_trt)
            for c in ("log_fold_change", "t"):
                assert r[c] is s[c] is None or r[c] == pytest.approx(-s[c])
