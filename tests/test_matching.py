"""One-to-one pairings against a search through all of them."""

import random
from functools import cache

import pytest

from paddock.jobs import match_driver_lists
from paddock.operators.matching import auction, best_pairing

SCHEMA = "left long, right string, weight long"


def greatest_total(pairs):
    """The greatest total weight, by trying every partner for every left entry."""
    lefts = sorted({left for left, _, _ in pairs})

    @cache
    def best(at, taken):
        if at == len(lefts):
            return 0
        own = [(right, weight) for left, right, weight in pairs if left == lefts[at] and right not in taken]
        return max([best(at + 1, taken), *(weight + best(at + 1, taken | {right}) for right, weight in own)])

    return best(0, frozenset())


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("method", [auction, best_pairing])
def test_no_pairing_weighs_more(spark, method, seed):
    draw = random.Random(seed)
    pairs = [(left, f"r{right}", draw.randint(1, 4)) for left in range(5) for right in range(4) if draw.random() < 0.7]
    found = method(spark.createDataFrame(pairs, SCHEMA)).select("left", "right", "weight").collect()
    assert set(map(tuple, found)) <= set(pairs)
    assert len({row.left for row in found}) == len({row.right for row in found}) == len(found)
    assert sum(row.weight for row in found) == greatest_total(pairs)


def test_equal_pairs_and_no_pairs(spark):
    pairs = [(1, "a", 1), (1, "b", 1), (2, "c", 5)]
    assert {row.left for row in best_pairing(spark.createDataFrame(pairs, SCHEMA)).collect()} == {1, 2}
    assert best_pairing(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_drivers_match_their_known_references(spark, small):
    found = match_driver_lists(spark, small).collect()
    assert found and all(row.driver_ref == row.driver_id for row in found)
