"""Group near-duplicate documents using a Chosen Path similarity join on their shingle sets.

1. Sketch each text once and deduplicate identical shingle sets.
2. In the initial tree nodes, verify only a spanning forest of the candidate pairs. This connects
   nearly all duplicates without materializing every pair.
3. Split nodes that still contain several groups until they are small, then verify every candidate
   pair whose members are in different groups.

Every edge is verified against the full sets, so false negatives are possible but false positives
are not.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
)

from ordertrail.llm.batches import map_column, slice_by_size
from ordertrail.llm.chosen_path import ChosenPath
from ordertrail.llm.rows import BROADCAST_KEYS, row_key
from ordertrail.llm.shingles import (
    SKETCH_SCHEMA,
    are_similar,
    find_candidate_pairs,
    shingle_sets,
    sketch_texts,
)
from ordertrail.operators.components import connected_components
from ordertrail.operators.joins import broadcast_if_small, lookup_join
from ordertrail.sources.scratch import ScratchFolder, stage

_PAIR_SCHEMA = "one long, other long"


def group_near_duplicates(
    docs: DataFrame, sim_join: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are connected when the
    Jaccard similarity of their shingles meets the threshold. ``component_id`` is the minimum id in
    the connected component, and ``kept`` is true if it equals the row's id. ``key`` and ``leader``
    are the row keys of the document and of its group's representative (first document).

    Texts are never truncated. A text that is null or has no words has no shingles and forms its own
    group. Rows with a duplicate id are each grouped by their own text. Null ids sort last, so
    ``component_id`` is null only if the group has no other id. Other columns are ignored.
    """
    texts = docs.select(row_key(docs).alias("key"), "text")
    sketch = partial(
        sketch_texts,
        width=sim_join.shingle_words,
        minhashes=sim_join.minhashes,
        seed=sim_join.seed,
    )
    with ScratchFolder(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.stage(
            map_column(texts, "text", sketch, SKETCH_SCHEMA).withColumn(
                "set_id", monotonically_increasing_id()
            )
        )
        sets = scratch.stage(_distinct_sets(sketches))
        representatives = _group_representatives(
            sets, _find_components(texts, sets, sim_join, scratch)
        )
        representative = coalesce("leader", "key")
        grouped = lookup_join(
            sketches.select("key", "n_shingles", "fingerprint"),
            representatives,
            ["fingerprint"],
        )
        return stage(
            grouped.select(
                "key.doc_id",
                "n_shingles",
                representative["doc_id"].alias("component_id"),
                representative["doc_id"].eqNullSafe(col("key.doc_id")).alias("kept"),
                "key",
                representative.alias("leader"),
            ),
            "duplicate-groups",
        )


def drop_near_duplicates(
    docs: DataFrame, sim_join: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return the representative row of each ``group_near_duplicates`` group, with all columns.

    Rows with the same id and text are deduplicated to exactly one, regardless of input order.
    """
    representatives = (
        group_near_duplicates(docs, sim_join)
        .filter("key = leader")
        .select("key")
        .distinct()
    )
    keyed_docs = docs.select(struct("*").alias("document"), row_key(docs).alias("key"))
    window = Window.partitionBy("key").orderBy(
        to_json(col("document").dropFields("text"))
    )
    deduplicated = keyed_docs.withColumn("repeat", F.row_number().over(window)).filter(
        "repeat = 1"
    )
    return deduplicated.join(representatives, "key", "left_semi").select("document.*")


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return the first row per non-empty shingle set. Duplicates are pruned before the shuffle."""
    ranked = sketches.filter("n_shingles > 0").withColumn(
        "rank", struct(isnull("key.doc_id").alias("has_no_id"), "key")
    )
    row_number = F.row_number().over(Window.partitionBy("fingerprint").orderBy("rank"))
    return ranked.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _find_components(
    texts: DataFrame, sets: DataFrame, sim_join: ChosenPath, scratch: ScratchFolder
) -> DataFrame:
    """Map each connected ``set_id`` to its component's minimum id as ``group``.

    The set with the minimum id has no row of its own.
    """
    members = scratch.stage(sim_join.first_nodes(sets))
    singletons = sets.withColumn("group", col("set_id"))
    forest = scratch.stage(
        _candidate_pairs(
            sim_join.scouting_cells(members), singletons, sim_join, spanning=True
        )
    )
    edges = _verify_pairs(forest, texts, sets, sim_join, scratch)
    groups = connected_components(edges, "one", "other").toDF("set_id", "group")

    cells = sim_join.closing_cells(_with_group(members, groups), sets, scratch)
    candidates = _candidate_pairs(
        cells, _with_group(sets, groups), sim_join, spanning=False
    )
    unverified = scratch.stage(candidates.join(forest, ["one", "other"], "left_anti"))
    new_edges = _verify_pairs(unverified, texts, sets, sim_join, scratch)
    if new_edges.isEmpty():
        return groups
    return connected_components(new_edges.union(groups), "one", "other").toDF(
        "set_id", "group"
    )


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    return df.join(groups, "set_id", "left").withColumn(
        "group", coalesce("group", "set_id")
    )


def _group_representatives(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each ``fingerprint`` to the key of its group's first document, as ``leader``."""
    grouped = _with_group(sets.select("set_id", "fingerprint", "rank"), groups)
    representatives = grouped.groupBy("group").agg(F.min("rank")["key"].alias("leader"))
    return lookup_join(grouped, representatives, ["group"], "inner").select(
        "fingerprint", "leader"
    )


def _candidate_pairs(
    cells: DataFrame, sets: DataFrame, sim_join: ChosenPath, spanning: bool
) -> DataFrame:
    """Return each cell's candidate pairs, or only their spanning forest if ``spanning`` is set."""
    member = struct("n_shingles", "set_id", "group", "parity")
    by_cell = cells.join(sets, "set_id").groupBy("cell")
    members = by_cell.agg(sort_array(collect_list(member)).alias("members")).select(
        "members"
    )
    compare = partial(_compare_cells, sim_join.exact_threshold, spanning)
    return members.mapInArrow(compare, _PAIR_SCHEMA).distinct()


def _compare_cells(
    threshold: Fraction, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["members"]
        *numeric_fields, parities = cells.values.flatten()
        sizes, ids, groups = (values.to_numpy() for values in numeric_fields)
        id_pairs = [np.empty((0, 2), np.int64)]
        for start, stop in pairwise(cells.offsets.to_pylist()):
            cell = slice(start, stop)
            bitmaps = parities[cell].to_pylist()
            pairs = find_candidate_pairs(sizes[cell], bitmaps, groups[cell], threshold)
            id_pairs.append(
                ids[cell][_spanning_forest(pairs, stop - start) if spanning else pairs]
            )
        yield pa.record_batch(list(np.concatenate(id_pairs).T), ["one", "other"])


def _spanning_forest(pairs: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return a spanning forest using Kruskal's algorithm, processing pairs in the given order."""
    tree_ids = list(range(n_nodes))
    selected = []
    for idx, (left, right) in enumerate(pairs.tolist()):
        left_tree, right_tree = tree_ids[left], tree_ids[right]
        if left_tree != right_tree:
            tree_ids = [left_tree if tree == right_tree else tree for tree in tree_ids]
            selected.append(idx)
            if len(selected) == n_nodes - 1:
                break
    return pairs[selected]


def _verify_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    sets: DataFrame,
    sim_join: ChosenPath,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the pairs whose full shingle sets are similar. Only candidates' texts are fetched."""
    if pairs.isEmpty():
        return pairs
    candidate_ids = pairs.select(
        explode(array("one", "other")).alias("set_id")
    ).distinct()
    candidate_keys = scratch.stage(
        sets.select("set_id", "key").join(candidate_ids, "set_id")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_keys, BROADCAST_KEYS), "key"
    )
    text_lookup = scratch.stage(
        candidate_texts.select("set_id", "text").dropDuplicates(["set_id"])
    )
    for side in ("one", "other"):
        pairs = lookup_join(
            pairs, text_lookup.toDF(side, f"{side}_text"), [side], "inner"
        )
    compare = partial(_compare_texts, sim_join.shingle_words, sim_join.exact_threshold)
    return scratch.stage(pairs.mapInArrow(compare, _PAIR_SCHEMA))


def _compare_texts(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in map(batch.__getitem__, slice_by_size(batch["other_text"])):
            left_sets, right_sets = (
                shingle_sets(chunk[column], width)
                for column in ("one_text", "other_text")
            )
            is_similar = [
                are_similar(left, right, threshold)
                for left, right in zip(left_sets, right_sets)
            ]
            yield chunk.select(["one", "other"]).filter(is_similar)
