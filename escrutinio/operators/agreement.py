"""Count pairwise voting agreement between members without enumerating the pairs in each roll call.

A committee's roll calls are grouped into blocks of 64, and a member's ballots in a block are packed into
one bitmask per option. A pair's shared and matching ballots in a block then take two popcounts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from escrutinio.cluster import materialize
from escrutinio.functions.numbers import total
from escrutinio.operators.assembly import CAST_OPTIONS
from escrutinio.operators.groups import join_tiles, disable_broadcast, with_group_totals

_BLOCK_KEY = ["comision_id", "block"]
_MASK_COLUMNS = [option.lower() for option in CAST_OPTIONS]


def ballot_masks(ballots: DataFrame) -> DataFrame:
    """Build option bitmasks per block and member, with their union (`voted`) and the block's member count (`crowd`)."""
    roll_call_index = (
        F.dense_rank().over(Window.partitionBy("comision_id").orderBy("votacion_id"))
        - 1
    )
    mask_exprs = (
        F.expr(f"bit_or(if(opcion = '{option}', shiftleft(1L, number % 64), 0L))")
        for option in CAST_OPTIONS
    )
    return materialize(
        ballots.filter(F.col("opcion").isin(*CAST_OPTIONS))
        .withColumn("number", roll_call_index)
        .groupBy(
            "comision_id",
            F.expr("number DIV 64").alias("block"),
            F.col("convencional").alias("name"),
        )
        .agg(*(mask.alias(name) for mask, name in zip(mask_exprs, _MASK_COLUMNS)))
        .withColumns(
            {
                "voted": F.expr(" | ".join(_MASK_COLUMNS)),
                "crowd": F.count("*").over(Window.partitionBy(*_BLOCK_KEY)),
            }
        )
    )


def _candidate_pairs(masks: DataFrame, min_shared: int, tile_size: int) -> DataFrame:
    """Return the (`name`, `partner`) pairs that could reach `min_shared`, with the member with fewer ballots first.

    Members with fewer than `min_shared` ballots are pruned. Members below that threshold in oversized
    blocks must also share a regular block with every qualifying partner, so they are excluded from the
    oversized ones. The remaining rows of an oversized block are split into tiles to spread them across tasks.
    """
    is_oversized = F.col("crowd") > tile_size
    n_cast = F.bit_count("voted")
    members = with_group_totals(
        masks,
        ["name"],
        n_ballots=F.sum(n_cast),
        n_crowded=total(F.when(is_oversized, n_cast)),
    )
    members = members.filter(
        F.when(is_oversized, F.col("n_crowded")).otherwise(F.col("n_ballots"))
        >= min_shared
    ).select(
        *_BLOCK_KEY,
        "voted",
        F.struct("n_ballots", "name").alias("member"),
        F.ceil(F.col("crowd") / tile_size).alias("n_tiles"),
    )
    salted = members.selectExpr(
        *_BLOCK_KEY, "pmod(xxhash64(member), n_tiles) AS tile", "member", "voted"
    )
    replicated = members.selectExpr(
        *_BLOCK_KEY,
        "explode(sequence(0, n_tiles - 1)) AS tile",
        "member AS other",
        "voted AS also",
    )
    pairs = join_tiles(salted, replicated, [*_BLOCK_KEY, "tile"]).filter(
        "(voted & also) != 0 AND member < other"
    )
    return pairs.selectExpr("member.name", "other.name AS partner").distinct()


def agreement_counts(
    masks: DataFrame, min_shared: int, tile_size: int = 256
) -> DataFrame:
    """Return `n_shared` and `n_agreed` for pairs `member_a` < `member_b` with at least `min_shared` shared roll calls."""
    partners = masks.select(
        *_BLOCK_KEY,
        F.col("name").alias("partner"),
        F.struct("voted", *_MASK_COLUMNS).alias("other"),
    )
    agreed_sql = " | ".join(f"({mask} & other.{mask})" for mask in _MASK_COLUMNS)
    return (
        _candidate_pairs(masks, min_shared, tile_size)
        .join(disable_broadcast(masks), "name")
        .join(disable_broadcast(partners), ["partner", *_BLOCK_KEY])
        .groupBy(
            F.least("name", "partner").alias("member_a"),
            F.greatest("name", "partner").alias("member_b"),
        )
        .agg(
            F.expr("sum(bit_count(voted & other.voted)) AS n_shared"),
            F.expr(f"sum(bit_count({agreed_sql})) AS n_agreed"),
        )
        .filter(F.col("n_shared") >= min_shared)
    )
