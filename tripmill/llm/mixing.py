"""Mix sources according to target weights into shuffled, equally sized shards.

Each source is treated as a stream of documents in a seeded order that repeats every epoch. The stream is read up
to the source's target size and split into blocks. A splitting tree allocates these exact block quotas to shards.
Each shard takes its own range of a permutation of the source's blocks and is then shuffled locally.
Planning uses only document ids and sizes.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.columns import column, finite_or_null, integer_divide
from tripmill.llm.documents import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    select_texts_with_id,
    broadcast_if_small,
    deduplicate_by_id,
    word_count,
)
from tripmill.llm.splitting_tree import split_quotas
from tripmill.operators.combine import join_null_safe
from tripmill.operators.ordered import row_number, running_sum, with_running_aggregates
from tripmill.scratch import Transform, intermediates, materialize
from tripmill.session import get_shuffle_partitions


@dataclass(frozen=True)
class Mix:
    """A sampling and sharding plan for a source mix.

    ``sizes`` holds each document's ``doc_id``, ``source`` and ``size`` in words, plus its source's ``source_size``
    and ``target``. ``draws`` holds one row each time a document is sampled: ``doc_id``, ``epoch``, ``size``,
    the number of ``words`` used, the ``shard``, and ``position``, the sort key within the shard.
    """

    docs: DataFrame
    sizes: DataFrame
    draws: DataFrame
    shards: int

    def documents(
        self, shard_column: str | None = "shard", position_column: str | None = None
    ) -> DataFrame:
        """Return one row per draw with the input columns, adding or overwriting the shard and position columns.

        Each partition holds whole shards or an equal part of one, in order, so writing the rows produces the
        shuffled mix.
        """
        rows = self.docs.select(
            "doc_id", F.struct(*map(column, self.docs.columns)).alias("row")
        )
        words_with_whitespace = F.regexp_extract_all(
            "row.text", F.lit(rf"\G[{WHITESPACE_CHARS}]*+{WORD_PATTERN}"), 0
        )
        truncated_row = F.col("row").withField(
            "text",
            F.array_join(
                F.slice(words_with_whitespace, 1, F.col("words").cast("int")), ""
            ),
        )
        partitions_per_shard = math.ceil(
            get_shuffle_partitions(self.docs.sparkSession) / self.shards
        )
        partition_id = F.col("shard") * partitions_per_shard + F.shiftright(
            F.shiftright("position", 32) * partitions_per_shard, 31
        )
        output_row = F.when(F.col("words") < F.col("size"), truncated_row).otherwise(
            F.col("row")
        )
        for output_name, input_name in (
            (shard_column, "shard"),
            (position_column, "position"),
        ):
            output_row = (
                output_row.withField(output_name, F.col(input_name))
                if output_name
                else output_row
            )
        return (
            rows.join(self.draws, "doc_id")
            .repartitionById(
                self.shards * partitions_per_shard, partition_id.cast("int")
            )
            .sortWithinPartitions("position", "doc_id", "epoch")
            .withColumn("row", output_row)
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = 3,
    whole_documents: bool = False,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    min_shards: int = 8,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``total_words`` words (default: the corpus size), sampling each ``source`` by its ``weight``.

    A source's target is capped at ``max_epochs`` times its size, and the excess is redistributed by weight. The
    last document of a source is truncated to meet the target exactly. With ``whole_documents`` it is instead kept
    or dropped, whichever is closer to the target. There are at least ``min_shards`` shards, each with at most
    ``shard_blocks`` blocks of about ``block_words`` words. The mix is deterministic for a given seed, regardless
    of input partitioning.

    A null source is treated as its own group. Sources with a missing, non-positive or non-finite weight are not
    sampled, and multiple weights for one source are summed. Null and empty texts have size 0 and are never sampled.
    Rows are deduplicated by id, rows with a null id are dropped, and other columns are passed through. Empty input
    produces an empty mix.

    Sources may be arbitrarily large, but the summary with one small row per source is processed in a single task.
    """
    if (
        min(max_epochs, block_words, shard_blocks, min_shards) < 1
        or (total_words or 0) < 0
    ):
        raise ValueError(
            "epochs, block and shard sizes must be positive, and the total must not be negative"
        )
    docs = deduplicate_by_id(docs)
    with intermediates(docs.sparkSession) as checkpoint:
        texts = select_texts_with_id(docs, _source_column())
        word_counts = checkpoint(
            texts.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        )
        source_sizes = word_counts.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        targets = checkpoint(
            _compute_targets(
                source_sizes,
                checkpoint(_clean_weights(weights)),
                total_words,
                max_epochs,
            )
        )
        sizes = materialize(
            join_null_safe(word_counts, broadcast_if_small(targets), ["source"])
        )

        draws = checkpoint(_sample_sources(sizes, whole_documents, block_words, seed))
        blocks = checkpoint(draws.select("source_id", "block").distinct())
        total_blocks = blocks.count()
        num_shards = max(min_shards, math.ceil(total_blocks / shard_blocks))
        sharded_draws = draws.join(
            checkpoint(
                _assign_blocks_to_shards(
                    blocks, total_blocks, num_shards, seed, checkpoint
                )
            ),
            ["source_id", "block"],
        )
        position = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "epoch"), 1
        ).alias("position")
        draws = materialize(
            sharded_draws.select("doc_id", "epoch", "size", "words", "shard", position)
        )
    return Mix(docs, sizes.drop("source_id"), draws, num_shards)


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``weight_cycle``, in code point order with nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(weight_cycle)
    return (
        docs.select(_source_column())
        .distinct()
        .withColumn(
            "weight", F.lit([float(value) for value in weight_cycle])[weight_index]
        )
    )


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _clean_weights(weights: DataFrame) -> DataFrame:
    valid_weights = weights.select(
        _source_column(), finite_or_null(F.col("weight").cast("double")).alias("weight")
    ).filter("weight > 0")
    return valid_weights.groupBy("source").agg(F.sum("weight").alias("weight"))


def _compute_targets(
    source_sizes: DataFrame,
    weights: DataFrame,
    total_words: int | None,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's ``target`` with the water-filling algorithm, and assign a ``source_id``.

    Sources reach their caps in order of their cap-to-weight ratio. Assuming that the first k sources are capped
    gives a candidate level (words per unit weight) for the rest. The true level is the maximum over all k.
    """
    weighted_sources = join_null_safe(source_sizes, weights, ["source"], "left")
    weight = F.col("weight")
    global_window = Window.partitionBy()
    cap = F.when(weight.isNotNull(), F.col("source_size") * max_epochs).otherwise(0)
    word_budget = (
        F.sum("source_size").over(global_window)
        if total_words is None
        else F.lit(total_words)
    )
    preceding_cap_sum = F.sum(cap).over(Window.orderBy(cap / weight, "source")) - cap
    remaining_weight = F.sum(weight).over(
        Window.orderBy(F.desc(cap / weight), F.desc("source"))
    )
    levels = weighted_sources.withColumn(
        "level", (word_budget - preceding_cap_sum) / remaining_weight
    )
    return levels.select(
        "source",
        F.row_number().over(Window.orderBy("source")).alias("source_id"),
        "source_size",
        F.least(cap.cast("double"), F.max("level").over(global_window) * weight).alias(
            "target"
        ),
    )


def _sample_sources(
    sizes: DataFrame, whole_documents: bool, block_words: int, seed: int
) -> DataFrame:
    """Sample each source up to its target, assigning each draw to the ``block`` containing its start offset."""
    size = F.col("size")
    quota = F.floor(F.col("target") + 0.5)
    eligible_docs = sizes.filter((size > 0) & (quota > 0)).withColumn(
        "lot", F.xxhash64(F.lit(seed), "doc_id")
    )
    docs_with_offsets = with_running_aggregates(
        eligible_docs.drop("source"),
        ["source_id"],
        ["lot", "doc_id"],
        end=running_sum("size"),
    )
    epochs = F.sequence(
        F.lit(0), integer_divide(quota - 1, F.col("source_size")).cast("int")
    )
    start_offset = F.col("epoch") * F.col("source_size") + F.col("end") - size
    remaining_quota = quota - start_offset
    is_sampled, sampled_words = (
        (2 * remaining_quota >= size, size)
        if whole_documents
        else (remaining_quota > 0, F.least(size, remaining_quota))
    )
    draws = docs_with_offsets.withColumn("epoch", F.explode(epochs)).filter(is_sampled)
    block = integer_divide(start_offset, block_words).alias("block")
    return draws.select(
        "doc_id", "source_id", "epoch", "size", sampled_words.alias("words"), block
    )


def _assign_blocks_to_shards(
    blocks: DataFrame,
    total_blocks: int,
    num_shards: int,
    seed: int,
    checkpoint: Transform,
) -> DataFrame:
    """Assign each block to the ``shard`` whose range contains the block's rank in its source's permutation."""
    hashed_blocks = blocks.withColumn(
        "lot", F.xxhash64(F.lit(seed), "source_id", "block")
    )
    ranked_blocks = with_running_aggregates(
        hashed_blocks, ["source_id"], ["lot", "block"], rank=row_number()
    )
    shard_quotas = checkpoint(
        split_quotas(
            blocks.groupBy("source_id").agg(F.count("*").alias("blocks")),
            total_blocks,
            num_shards,
            seed,
        )
    )
    ranks = F.explode(
        F.sequence(F.col("first") + 1, F.col("first") + F.col("blocks"))
    ).alias("rank")
    assignments = ranked_blocks.join(
        shard_quotas.select("source_id", "shard", ranks), ["source_id", "rank"]
    )
    return assignments.select("source_id", "block", "shard")
