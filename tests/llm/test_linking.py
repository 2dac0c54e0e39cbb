import itertools
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wardbook.llm.linking import assign_tiles


def test_bounded_tiles_cover_unsettled_pairs_once_and_skip_settled_pairs(spark):
    members = [("hot", node, node >= 30) for node in range(600)]
    members += [("small", node, node > 0) for node in range(5)]
    members += [("done", node, True) for node in range(100)]
    df = spark.createDataFrame(members, "group string, node long, settled boolean")
    tiles = defaultdict(list)
    for row in assign_tiles(df, F.lit(1), 20).collect():
        tiles[row.group, row.left_block, row.right_block].append(row)

    pair_counts = Counter(
        (a.group, *sorted([a.node, b.node]))
        for tile in tiles.values()
        for a, b in itertools.combinations(tile, 2)
        if (a.on_left and b.on_right or b.on_left and a.on_right)
        and not (a.settled and b.settled)
    )
    all_pairs = itertools.combinations(members, 2)
    assert pair_counts == Counter(
        (*a[:2], b[1]) for a, b in all_pairs if a[0] == b[0] and not a[2]
    )
    assert max(map(len, tiles.values())) < 70
    assert Counter(group for group, _, _ in tiles) == {"hot": 3 + 2 * 29, "small": 1}
