"""Chosen Path similarity join trees, built with DataFrames.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each node
samples a few MinHash signature coordinates and routes each set to the child keyed by its MinHash
value at that coordinate. A node samples 1 / threshold coordinates on average, so a pair at the
threshold shares one node per depth in expectation, while less similar pairs are separated.

Nodes are never collected. A node is a key on (``node``, ``set_id``) rows, and its members are
compared in cells of roughly one to two times ``leaf_size`` sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ordertrail.operators.joins import lookup_join
from ordertrail.operators.shape import union_by_name
from ordertrail.sources.scratch import ScratchFolder


@dataclass(frozen=True)
class ChosenPath:
    """Configuration and candidate generation for a Chosen Path similarity join.

    Trees grow ``levels_per_step`` levels between shuffles. Nodes that are still oversized after
    ``max_steps`` steps are compared exhaustively, so the limit affects cost but drops no pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.99
    minhashes: int = 128
    leaf_size: int = 256
    levels_per_step: int = 3
    max_steps: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError("threshold must lie in (0, 1] and target_recall in (0, 1)")
        if (1 - self.threshold) ** self.minhashes >= 1 - self.target_recall:
            raise ValueError("too few minhashes for this threshold and recall")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def trees(self) -> int:
        """Number of trees needed for ``target_recall`` at the threshold and maximum depth.

        Recall is much higher for more similar pairs and for pairs in shallower nodes.
        """
        n, p = self.minhashes, self.threshold
        pmf = np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        agreement = np.arange(n + 1) / n
        extra_prob, n_samples = math.modf(1 / p)
        p_miss = np.zeros(n + 1)
        for _ in range(self.levels_per_step * self.max_steps):
            p_branch_miss = 1 - agreement * (1 - p_miss)
            p_miss = p_branch_miss**n_samples * (
                1 - extra_prob + extra_prob * p_branch_miss
            )
        return next(
            trees for trees in count(1) if pmf @ p_miss**trees <= 1 - self.target_recall
        )

    def first_nodes(self, sets: DataFrame) -> DataFrame:
        """Run the first branching step and return the members of nodes with at least two sets.

        Each row includes its node's ``size`` and ``pivot`` (the minimum ``set_id``).
        """
        roots = array(
            *(xxhash64(lit(self.seed), lit(tree)) for tree in range(self.trees))
        )
        paths = self._branch(
            sets.select("set_id", "signature", explode(roots).alias("node"))
        )
        node_stats = paths.groupBy("node").agg(
            F.count("*").alias("size"), F.min("set_id").alias("pivot")
        )
        return lookup_join(paths, node_stats.filter("size > 1"), ["node"], "inner")

    def scouting_cells(self, members: DataFrame) -> DataFrame:
        """Salt large nodes into cells, replicating the pivot to each. Small nodes form one cell.

        This is enough to connect a near-duplicate group of any size at linear cost.
        """
        n_salts = self._parts(col("size"))
        salts = when(col("set_id") == col("pivot"), _all_salts(n_salts)).otherwise(
            _hashed_salt(n_salts)
        )
        return _distinct_cells(members.withColumn("cell", explode(salts)))

    def closing_cells(
        self, members: DataFrame, sets: DataFrame, scratch: ScratchFolder
    ) -> DataFrame:
        """Return cells covering every pair in a leaf that is not already in the same ``group``.

        Only sets outside a node's largest group (counted in ``strangers``) can add an edge. A node
        with none is resolved, one with at most ``leaf_size`` is a leaf, and the rest branch again.
        """
        leaves = []
        is_leaf = col("strangers") <= self.leaf_size
        nodes = scratch.stage(_unresolved_members(members))
        for _ in range(1, self.max_steps):
            oversized = nodes.filter(~is_leaf).select("node", "set_id", "group")
            if oversized.isEmpty():
                break
            leaves.append(nodes.filter(is_leaf))
            by_set = oversized.groupBy("set_id", "group").agg(
                collect_list("node").alias("node")
            )
            with_signatures = by_set.join(sets.select("set_id", "signature"), "set_id")
            children = self._branch(with_signatures.withColumn("node", explode("node")))
            nodes = scratch.stage(_unresolved_members(children))
        return self._tile(self._pool(union_by_name([*leaves, nodes]), scratch))

    def _branch(self, df: DataFrame) -> DataFrame:
        """Expand each (``node``, ``signature``) row by one step along every chosen path."""
        extra_prob, n_samples = math.modf(1 / self.threshold)
        has_extra_sample = pmod(xxhash64("node"), lit(1 << 20)) < extra_prob * (1 << 20)
        coordinate = pmod(xxhash64("node", "pick"), lit(self.minhashes)).cast("int")
        for _ in range(self.levels_per_step):
            df = (
                df.withColumn("pick", explode(lit(list(range(int(n_samples) + 1)))))
                .filter((col("pick") < n_samples) | has_extra_sample)
                .withColumn(
                    "node", xxhash64("node", "pick", get("signature", coordinate))
                )
            )
        return df.drop("pick", "signature")

    def _pool(self, leaves: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Merge leaves with the same largest group when a combined grid produces fewer rows.

        A large group is otherwise compared with the same outside sets in many leaves. Merging
        compares them in a single grid that still covers every pair that shared a leaf.
        """
        keys = ["largest_group"]
        size = col("size")
        n_minority = col("strangers")
        is_minority = col("group") != col("largest_group")
        height = self._parts(n_minority)
        width = self._parts(size)
        n_replicas = height + when(is_minority, width - 1).otherwise(0)
        leaf_costs = leaves.groupBy(*keys).agg(F.sum(n_replicas).alias("places"))
        members = leaves.select(*keys, "set_id", "group").distinct()
        stats = members.groupBy(*keys).agg(
            F.count("*").alias("size"), count_if(is_minority).alias("strangers")
        )
        is_cheaper = size * height + n_minority * (width - 1) < col("places")
        to_merge = scratch.stage(
            stats.join(leaf_costs, keys)
            .filter((size > self.leaf_size) & is_cheaper)
            .drop("places")
        )
        if to_merge.isEmpty():
            return leaves
        merged = lookup_join(members, to_merge, keys, "inner").withColumn(
            "node", xxhash64(*keys)
        )
        return union_by_name([merged, lookup_join(leaves, to_merge, keys, "left_anti")])

    def _tile(self, leaves: DataFrame) -> DataFrame:
        """Partition each leaf into a grid of cells.

        Every set is replicated across one grid column. Sets outside the largest group are also
        replicated across one grid row.
        """
        height = self._parts(col("strangers"))
        width = self._parts(col("size"))
        column = transform(
            _all_salts(height), lambda i: i * width + _hashed_salt(width)[0]
        )
        row = transform(
            _all_salts(width), lambda j: _hashed_salt(height)[0] * width + j
        )
        is_minority = col("group") != col("largest_group")
        cells = when(is_minority, array_union(column, row)).otherwise(column)
        return _distinct_cells(leaves.withColumn("cell", explode(cells)))

    def _parts(self, size: Column) -> Column:
        """Return the salt count, a power of two so that similar nodes are partitioned alike."""
        exponent = ceil(log2(greatest(size / self.leaf_size, lit(1))))
        return F.pow(2, exponent).cast("long")


def _all_salts(n_salts: Column) -> Column:
    return sequence(lit(0).cast("long"), n_salts - 1)


def _hashed_salt(n_salts: Column) -> Column:
    return array(pmod(xxhash64("set_id"), n_salts))


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-group nodes, with ``size``, ``largest_group`` and ``strangers``."""
    group_counts = members.groupBy("node", "group").count()
    node_stats = group_counts.groupBy("node").agg(
        F.sum("count").alias("size"),
        F.max(struct("count", "group"))["group"].alias("largest_group"),
        (F.sum("count") - F.max("count")).alias("strangers"),
    )
    memberships = members.select("node", "set_id", "group")
    return lookup_join(
        memberships, node_stats.filter("strangers > 0"), ["node"], "inner"
    )


def _distinct_cells(members: DataFrame) -> DataFrame:
    """Return (``cell``, ``set_id``) rows for deduplicated cells with at least two sets.

    Duplicate cells are common because similar sets collide in most trees.
    """
    cells = members.groupBy("node", "cell").agg(
        sort_array(collect_set("set_id")).alias("ids")
    )
    distinct = cells.select("ids").filter(F.size("ids") > 1).distinct()
    return distinct.select(xxhash64("ids").alias("cell"), "ids").select(
        "cell", explode("ids").alias("set_id")
    )
