import random
from itertools import pairwise

from ebbtide.operators.links import find_linked_groups
from tests.support.compare import assert_rows_equal
from tests.support.feeds import Txn, create_df


def test_long_chains_and_cliques_form_connected_components(spark, whole_and_sliced):
    chain = [f"chain{n}" for n in random.Random(41).sample(range(100), 100)]
    clique = [f"crowd{n}" for n in range(120)]
    # The full-width letter sorts before the emoji in UTF-8 byte order, but after it in UTF-16 code unit order.
    unicode_pair = ["ｕ", "\U0001f4b3"]
    records = [
        (user, 1.0, n) for n, edge in enumerate(pairwise(chain)) for user in edge
    ]
    records += [(user, 2.0, 0) for user in clique]
    records += [(unicode_pair[0], 0.0, 5), (unicode_pair[1], -0.0, 5)]
    records += [("repeater", 3.0, 0)] * 60 + [("near miss", 1.0000001, 0)]
    rows = [Txn(seq, *record, 0) for seq, record in enumerate(records)]

    expected = [
        (user, min(group), len(group))
        for group in (chain, clique, unicode_pair)
        for user in group
    ]
    assert_rows_equal(find_linked_groups(create_df(spark, rows)), expected)
