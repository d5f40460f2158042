"""Influence and company in overlapping groups against dense matrices, on made-up groups."""

import random

import numpy as np
import pytest

from tabwright.operators.influence import company, influence


def plain(members, links, damping=0.85):
    """Influence from the dense linear system, and the number of others met."""
    place, n = {m: i for i, m in enumerate(members)}, len(members)
    groups = sorted({g for _, g in links})
    table = np.zeros((n, len(groups)))
    for m, g in links:
        table[place[m], groups.index(g)] = 1
    w = table @ table.T
    np.fill_diagonal(w, 0)
    total = w.sum(axis=0)
    passed = np.where(total > 0, w / np.maximum(total, 1), 1 / n)
    found = np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n))
    return dict(zip(members, found)), {m: int((w[i] > 0).sum()) for m, i in place.items()}


@pytest.mark.parametrize("case", ["mixed", "pairs in a chain", "nobody together"])
def test_influence_and_company_equal_the_dense_solution(spark, case):
    made = random.Random(7)
    members = [*range(1, 41), 40_000, 70_000]
    if case == "mixed":
        links = {(made.choice(members[:-1]), made.randint(1, 12)) for _ in range(90)}
        links |= {(m, 99) for m in members[5:30]}
    elif case == "pairs in a chain":
        links = {(m, g) for g in range(1, 40) for m in (g, g + 1)}
    else:
        links = {(m, m) for m in members}
    frame = spark.createDataFrame(sorted(links), "member long, group long")
    found = influence(spark.createDataFrame([(m,) for m in members], "member long"), frame)
    expected, met = plain(members, links)
    found = {r.member: r.influence for r in found.collect()}
    assert found == pytest.approx(expected, rel=1e-6) and sum(found.values()) == pytest.approx(1)
    for large in (0, 9, 1000):
        others = {r.member: r.others for r in company(frame, large).collect()}
        assert others == {m: n for m, n in met.items() if n}


def test_no_members_give_no_rows(spark):
    none = spark.createDataFrame([], "member long, group long")
    assert influence(none.select("member"), none).count() == 0 and company(none).count() == 0
