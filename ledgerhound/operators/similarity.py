"""Find pairs of senders with similar payee sets.

Implements an exact Jaccard similarity join with prefix filtering (Xiao et al., 2008). With payees
sorted by ascending frequency, two similar senders must share a payee in their prefixes, so very
common payees do not cause a candidate pair explosion. Senders with identical payee sets are
deduplicated to one representative before the join and expanded afterwards.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, desc, lit, xxhash64

from ledgerhound.distributed.joins import many_to_many_join, skew_join
from ledgerhound.distributed.ordering import with_row_number
from ledgerhound.distributed.scratch import release_tables, stored
from ledgerhound.functions.conditions import is_between_distinct_accounts


def _group_identical_payee_sets(payees: DataFrame, min_payees: int) -> DataFrame:
    """Return each sender's payee count (``size``) and group representative (``leader``).

    The representative is the lowest account ID among the senders with the same payee set.
    """
    digests = [bit_xor(xxhash64(lit(seed), "payee")) for seed in (1, 2)]
    senders = (
        payees.groupBy("account")
        .agg(count("*").alias("size"), array(*digests).alias("digest"))
        .filter(col("size") >= min_payees)
    )
    representatives = senders.groupBy("digest", "size").agg(
        F.min("account").alias("leader")
    )
    return skew_join(senders, representatives, ["digest", "size"]).drop("digest")


def _get_shared_payees(payees: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return the account-payee rows whose payee is shared by multiple representatives.

    ``left`` is the suffix length: this payee plus those after it in ascending frequency order.
    """
    representative_payees = skew_join(
        payees, representatives.select("account", "size"), "account"
    )
    payee_counts = representative_payees.groupBy("payee").count().filter("count > 1")
    sort_keys = ["account", desc("count"), "payee"]
    ranked_payees = with_row_number(
        skew_join(representative_payees, payee_counts, "payee"), sort_keys, "place"
    )
    account_offsets = ranked_payees.groupBy("account").agg(
        F.min("place").alias("first")
    )
    return skew_join(ranked_payees, account_offsets, "account").selectExpr(
        "payee", "account", "size", "place - first + 1 AS left"
    )


def _generate_candidate_pairs(
    shared_payees: DataFrame, threshold: Decimal
) -> DataFrame:
    """Return the pairs ``a, b`` that pass the prefix and positional filters.

    Both suffixes, starting at the rarest shared payee, must be long enough to reach ``threshold``.
    """

    def select_prefix(alias: str, condition: str) -> DataFrame:
        return shared_payees.filter(condition).toDF(
            "payee", alias, f"size_{alias}", f"left_{alias}"
        )

    index_prefix = select_prefix(
        "a", f"left * (1 + {threshold}) >= size * 2 * {threshold}"
    )
    probe_prefix = select_prefix("b", f"left >= size * {threshold}")
    return (
        many_to_many_join(probe_prefix, index_prefix, "payee")
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(
            f"least(left_a, left_b) * (1 + {threshold}) >= (size_a + size_b) * {threshold}"
        )
        .selectExpr("a", "b", "size_a + size_b AS sizes")
        .distinct()
    )


def find_similar_accounts(
    transfers: DataFrame, threshold: Decimal = Decimal("0.6"), min_payees: int = 5
) -> DataFrame:
    """Return all sender pairs whose payee sets have a Jaccard similarity of at least ``threshold``."""
    edges = transfers.filter(is_between_distinct_accounts()).select(
        "account_from", "account_to"
    )
    payees = stored(edges.distinct().toDF("account", "payee"))
    sender_groups = stored(_group_identical_payee_sets(payees, min_payees))
    representatives = sender_groups.filter("account = leader")
    shared_payees = stored(_get_shared_payees(payees, representatives))
    release_tables(payees)

    candidate_payees = many_to_many_join(
        _generate_candidate_pairs(shared_payees, threshold),
        shared_payees.selectExpr("account AS a", "payee"),
        "a",
    )
    similar_pairs = (
        skew_join(
            candidate_payees,
            shared_payees.selectExpr("account AS b", "payee"),
            ["b", "payee"],
        )
        .groupBy("a", "b", "sizes")
        .agg(count("*").alias("shared"))
        .filter(f"shared >= (sizes - shared) * {threshold}")
        .union(
            representatives.selectExpr(
                "account AS a", "account AS b", "size * 2", "size"
            )
        )
    )
    for side in ("a", "b"):
        members = sender_groups.selectExpr(
            f"leader AS {side}", f"account AS twin_{side}"
        )
        similar_pairs = many_to_many_join(similar_pairs, members, side)
    return similar_pairs.filter("a <> b OR twin_a < twin_b").selectExpr(
        "least(twin_a, twin_b) AS account_a",
        "greatest(twin_a, twin_b) AS account_b",
        "shared AS shared_payees",
        "shared / (sizes - shared) AS similarity",
    )
