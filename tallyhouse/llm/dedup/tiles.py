"""Pairwise comparison within arbitrarily large groups, using tasks of bounded size.

Each group is split into blocks, and a *tile* is a pair of blocks. Most groups have one block and one tile. Tasks
emit results per member, never per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.tasks import Group, map_groups
from tallyhouse.operators.keyed import skew_aware_join
from tallyhouse.runtime.scratch import materialize


def assign_blocks(members: DataFrame, load: Column, is_active: Column) -> DataFrame:
    """Hash-partition ``(group, member)`` rows into blocks. ``load`` is the fraction of a block each member occupies.

    Active members are compared with every other member of their group; two inactive members are never compared.
    Groups with nothing to compare are dropped.
    """
    counts = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum(F.when(is_active, load).otherwise(0))).alias("n_open"),
        F.ceil(F.sum(F.when(is_active, 0).otherwise(load))).alias("n_closed"),
    )
    groups = materialize(counts.where("size > 1 and n_open > 0").drop("size"))
    n_active = F.col("n_open")
    n_inactive = F.col("n_closed")
    member_hash = F.xxhash64("member")
    block = F.when(is_active, F.pmod(member_hash, n_active)).otherwise(
        n_active + F.pmod(member_hash, n_inactive)
    )
    n_partners = F.when(is_active, n_active + n_inactive).otherwise(n_active)
    joined = skew_aware_join(members, groups, "group")
    return joined.select(
        *members.columns, block.alias("block"), n_partners.alias("n_partners")
    )


def compare_blocks(
    blocks: DataFrame,
    compare: Callable[[Group, Group], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on the two blocks of every tile. A self-comparison passes the same object as both arguments."""

    def compare_tile(tile: Group) -> Sequence[np.ndarray]:
        if tile["low"][0] == tile["high"][0]:
            return compare(tile, tile)
        is_low = tile["block"] == tile["low"]
        return compare(
            *(
                {name: values[mask] for name, values in tile.items()}
                for mask in (is_low, ~is_low)
            )
        )

    paired = blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
    )
    tiles = paired.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return map_groups(
        tiles.drop("partner", "n_partners"),
        ["group", "low", "high"],
        compare_tile,
        schema,
    )
