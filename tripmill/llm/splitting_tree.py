"""Allocate exact block quotas to shards with the same distribution as a global shuffle, without performing one.

The root holds every source's quota and all shards. Each node assigns half of its shards to each child, and samples
the left child's blocks from the multivariate hypergeometric distribution. As a result, source quotas are preserved
exactly, shard sizes differ by at most one block, and each shard's mix is distributed as under a uniform
permutation. Randomness comes from hashing the seed and the node, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import integer_divide
from tripmill.llm.documents import let
from tripmill.session import get_shuffle_partitions

# Number of tree levels that a task expands before the nodes are repartitioned.
_LEVELS_PER_STAGE = 6


def split_quotas(
    quotas: DataFrame, total_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Allocate the ``blocks`` of each ``source_id``, which sum to ``total_blocks``, to shards numbered from 0.

    Returns ``shard``, ``source_id``, ``first`` and ``blocks``, where the last two are the offset and length of the
    shard's range of that source's blocks. A source's ranges are disjoint and cover its quota. Each tree node is one
    row, with an entry for every source that has blocks in the node.
    """

    def get_block_offset(shard: Column) -> Column:
        return shard.cast("bigint") * (total_blocks // num_shards) + F.least(
            shard, F.lit(total_blocks % num_shards)
        )

    low, high = F.col("low"), F.col("high")
    middle = integer_divide(low + high, 2).cast("int")
    population = get_block_offset(high) - get_block_offset(low)
    left_size = get_block_offset(middle) - get_block_offset(low)
    left_counts = sample_multivariate_hypergeometric(
        F.col("shares.blocks"),
        population,
        left_size,
        F.xxhash64(F.lit(seed), low, high),
    )

    def split_node(left_counts: Column) -> Column:
        left_shares = F.zip_with(
            "shares",
            left_counts,
            lambda share, count: _make_share(share["source_id"], share["first"], count),
        )
        right_shares = F.zip_with(
            "shares",
            left_counts,
            lambda share, count: _make_share(
                share["source_id"], share["first"] + count, share["blocks"] - count
            ),
        )
        return F.array(
            _make_node(low, middle, left_shares), _make_node(middle, high, right_shares)
        )

    root_shares = F.sort_array(
        F.collect_list(
            _make_share(F.col("source_id"), F.lit(0).cast("bigint"), F.col("blocks"))
        )
    )
    nodes = quotas.agg(
        _make_node(F.lit(0), F.lit(num_shards), root_shares).alias("root")
    ).select("root.*")
    child_nodes = F.inline(let(left_counts, split_node))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(child_nodes).filter(F.size("shares") > 0)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "low"
            )
    return nodes.select(low.alias("shard"), F.inline("shares"))


def _make_share(source_id: Column, first_block: Column, blocks: Column) -> Column:
    return F.struct(
        source_id.alias("source_id"), first_block.alias("first"), blocks.alias("blocks")
    )


def _make_node(low: Column, high: Column, shares: Column) -> Column:
    non_empty_shares = F.filter(shares, lambda share: share["blocks"] > 0)
    return F.struct(
        low.alias("low"), high.alias("high"), non_empty_shares.alias("shares")
    )


def sample_multivariate_hypergeometric(
    class_sizes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``draws`` items come from each class. ``class_sizes`` must sum to ``population``.

    Each class is sampled against all remaining classes, conditional on the counts already drawn.
    """

    def make_state(population: Column, draws: Column, counts: Column) -> Column:
        return F.struct(
            population.alias("population"), draws.alias("draws"), counts.alias("counts")
        )

    def sample_class(state: Column, class_size: Column) -> Column:
        def update_state(count: Column) -> Column:
            return make_state(
                state["population"] - class_size,
                state["draws"] - count,
                F.array_append(state["counts"], count),
            )

        class_seed = F.xxhash64(seed, F.size(state["counts"]))
        return let(
            sample_hypergeometric(
                state["population"], class_size, state["draws"], class_seed
            ),
            update_state,
        )

    initial_state = make_state(
        population.cast("bigint"), draws.cast("bigint"), F.array().cast("array<bigint>")
    )
    return F.aggregate(class_sizes, initial_state, sample_class)["counts"]


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, deterministically for a given ``seed``.

    Uses the Gumbel-max trick: add Gumbel noise to each possible count's log-probability and take the argmax. Counts
    more than ``5 * sqrt(min(successes, draws))`` from the mean are skipped, since by Hoeffding's inequality their
    combined probability is below 1e-21.
    """
    max_count = F.least(successes, draws).cast("bigint")
    mean = successes / F.greatest(population, F.lit(1)) * draws
    max_deviation = 5 * F.sqrt(max_count)
    lower_bound = F.greatest(
        F.floor(mean - max_deviation), successes + draws - population, F.lit(0)
    ).cast("bigint")
    upper_bound = F.least(F.ceil(mean + max_deviation), max_count)

    def make_state(log_weight: Column, score: Column, count: Column) -> Column:
        return F.struct(
            log_weight.alias("log_weight"), score.alias("score"), count.alias("count")
        )

    def update_argmax(state: Column, count: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, count), 12) + 0.5) / 2.0**52
        score = state["log_weight"] - F.log(-F.log(uniform))
        next_pmf_ratio = (
            (successes - count)
            / (count + 1)
            * ((draws - count) / (population - successes - draws + count + 1))
        )
        best_count = F.when(score > state["score"], count).otherwise(state["count"])
        return make_state(
            state["log_weight"] + F.log(next_pmf_ratio),
            F.greatest(score, state["score"]),
            best_count,
        )

    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        make_state(F.lit(0.0), F.lit(float("-inf")), lower_bound),
        update_argmax,
    )["count"]
