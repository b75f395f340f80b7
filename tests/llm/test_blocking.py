from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import lit

from ledgerhound.llm.blocking import assign_comparison_blocks
from tests.builders import make_df


@pytest.mark.parametrize("most_keys, broadcast", [(3, True), (10**9, False)])
def test_pairs_each_probe_with_each_same_key_target_once(
    spark, configure, most_keys, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    probes = [(1, member) for member in range(25)] + [(2, 0), (3, 0)]
    targets = [(1, member) for member in range(60)] + [(2, 7), (4, 7)]
    input_dfs = [
        make_df(spark, "key bigint, member bigint", rows) for rows in (probes, targets)
    ]
    blocks_df = assign_comparison_blocks(
        *input_dfs, "key", ["member"], lit(1 / 8), most_keys
    )

    members_by_block = defaultdict(lambda: ([], []))
    for row in blocks_df.collect():
        members_by_block[row.key, row.block][not row.probing].append(
            (row.key, row.member)
        )
    pair_counts = Counter(
        pair for block in members_by_block.values() for pair in product(*block)
    )

    assert pair_counts == Counter(
        (probe, target)
        for probe, target in product(probes, targets)
        if probe[0] == target[0]
    )
    assert max(len(side) for block in members_by_block.values() for side in block) < 25
    assert (
        "BroadcastHashJoin" in blocks_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcast
