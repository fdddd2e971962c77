"""Find candidate similar sets with a chosen-path join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples a few positions of the MinHash signature and assigns its documents to one
child per position and token. It samples ``1 / threshold`` positions on average, so a pair at the
threshold shares one child in expectation, while less similar pairs are quickly separated. Small
nodes compare all signatures pairwise. The number of independent trees is chosen to reach the
target recall for a pair at the threshold.

Spark expands the trees until each node fits in a task, and tasks build the remaining subtrees
locally. Two documents whose signatures nearly match are a *candidate pair*. The result does not
list every such pair; it contains just enough links to connect them.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfrank.llm.arrays import run_slices
from shelfrank.llm.components import LINK_SCHEMA, component_roots, to_star_links
from shelfrank.llm.shingles import SIGNATURE_TOKENS
from shelfrank.operators.skew import join_lookup
from shelfrank.session import materialize

# Counting node sizes requires a shuffle, so expand this many levels between counts.
_LEVELS_PER_ROUND = 3
_MAX_TREES = 1000


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and search parameters for near-duplicate detection.

    ``recall`` is the probability of finding a pair with Jaccard similarity exactly ``threshold``;
    more similar pairs have higher recall. Nodes with at most ``leaf_size`` documents are not split,
    and ``task_size`` is the maximum node size processed by a single task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 250
    task_size: int = 20_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if self.shingle_words < 1 or min(self.leaf_size, self.task_size) < 2:
            raise ValueError(
                "A shingle needs a word, and a node room for two documents"
            )

    @property
    def disagreements(self) -> np.ndarray:
        """Binomial distribution of the signature Hamming distance for a pair at the threshold."""
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [comb(n, k) * (1.0 - p) ** k * p ** (n - k) for k in range(n + 1)]
        )

    @cached_property
    def reach(self) -> int:
        """Maximum Hamming distance of a candidate pair. Uses half of the false-negative budget."""
        cdf = np.cumsum(self.disagreements)
        return int(np.searchsorted(cdf, 1 - (1 - self.recall) / 2))

    @property
    def deep_branching(self) -> float:
        """Mean positions sampled per node below the first levels, where few documents remain.

        Any candidate pair shares more than one child in expectation, so its probability of
        sharing a node does not decay to zero with tree depth.
        """
        return 1.1 * SIGNATURE_TOKENS / max(1, SIGNATURE_TOKENS - self.reach)

    @property
    def trees(self) -> int:
        """Minimum number of trees that achieves ``recall`` at the threshold, at any depth."""
        distances = np.arange(SIGNATURE_TOKENS + 1)
        p_separated = np.zeros(len(distances))
        for branching in [self.deep_branching] * 500 + [
            1 / self.threshold
        ] * _LEVELS_PER_ROUND:
            p_branch_miss = 1 - (1 - distances / SIGNATURE_TOKENS) * (1 - p_separated)
            p_separated = p_branch_miss ** int(branching) * (
                1 - branching % 1 * (1 - p_branch_miss)
            )
        p_miss = np.where(distances <= self.reach, p_separated, 1)
        distance_pmf = self.disagreements
        for n_trees in range(1, _MAX_TREES + 1):
            if distance_pmf @ p_miss**n_trees <= 1 - self.recall:
                return n_trees
        raise ValueError(
            f"No {_MAX_TREES} trees reach this recall at so low a threshold"
        )


def _expand_nodes(members: DataFrame, branching: float) -> DataFrame:
    """Assign members to nodes ``_LEVELS_PER_ROUND`` levels down, seeding the sampling by node id."""
    n_branches_expr = f"int({branching}D + pmod(xxhash64(node), 65536) / 65536)"
    token_expr = f"signature[int(pmod(xxhash64(node, branch), {SIGNATURE_TOKENS}))]"
    for _ in range(_LEVELS_PER_ROUND):
        members = members.withColumn(
            "branch", expr(f"explode(sequence(1, {n_branches_expr}))")
        )
        members = members.withColumn(
            "node", expr(f"xxhash64(node, branch, {token_expr})")
        )
    return members.select("node", "doc_id")


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """Drop single-member nodes, and add each remaining node's ``size`` and a random ``pivot``."""
    nodes = members.groupBy("node").agg(
        count("*").alias("size"),
        min_by("doc_id", xxhash64("node", "doc_id")).alias("pivot"),
    )
    return join_lookup(members, nodes.filter("size > 1").hint("shuffle_hash"), "node")


def _extract_pivot_candidates(
    members: DataFrame, signatures: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Remove each large node's pivot and its candidates; return the links and remaining members.

    Branching alone would never separate near duplicates. By the triangle inequality, any candidate
    of a removed member is also close to the pivot, so it is linked to the pivot too. No pair is
    lost, and a cluster of any size costs one comparison per member.
    """
    pivots = signatures.toDF("pivot", "pivot_signature")
    paired = join_lookup(members.join(signatures, "doc_id"), pivots, "pivot")
    distance_expr = "size(array_remove(zip_with(signature, pivot_signature, (a, b) -> a = b), true))"
    distances = materialize(
        paired.selectExpr("node", "doc_id", "pivot", f"{distance_expr} AS distance")
    )
    is_candidate = col("distance") <= max_distance
    radii = (
        distances.filter(is_candidate)
        .groupBy("node")
        .agg(F.max("distance").alias("radius"))
    )
    neighbours = join_lookup(distances, radii, "node").filter(
        col("distance") <= col("radius") + max_distance
    )
    remaining = (
        distances.filter(~is_candidate)
        .select("node", "doc_id")
        .join(signatures, "doc_id")
    )
    return neighbours.select("doc_id", col("pivot").alias("root")), remaining


def _build_local_subtree(
    signatures: np.ndarray, seed: int, settings: JoinSettings
) -> Iterator[np.ndarray]:
    """Extract pivot candidates and split down to the leaves; yield links as 2 x n row indices."""
    rng = random.Random(seed)
    pending = [np.arange(len(signatures))]
    while pending:
        members = pending.pop()
        node_signatures = signatures[members]
        if len(members) <= settings.leaf_size:
            adjacency = (node_signatures[:, None] != node_signatures).sum(
                axis=2, dtype=np.uint8
            ) <= settings.reach
            yield np.stack([members, members[component_roots(adjacency)]])
            continue
        pivot = rng.choice(members)
        distances = (node_signatures != signatures[pivot]).sum(axis=1)
        is_candidate = distances <= settings.reach
        neighbours = members[
            distances <= distances[is_candidate].max() + settings.reach
        ]
        yield np.stack([neighbours, np.full_like(neighbours, pivot)])
        remaining = members[~is_candidate]
        for _ in range(int(settings.deep_branching + rng.random())):
            split_keys = signatures[:, rng.randrange(SIGNATURE_TOKENS)]
            ordered = remaining[np.argsort(split_keys[remaining], kind="stable")]
            pending += [
                ordered[run]
                for run in run_slices(split_keys[ordered])
                if run.stop - run.start > 1
            ]


def _link_small_nodes(
    members: DataFrame, signatures: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return links within nodes that fit in a task, deduplicating leaves with identical members."""
    nodes = members.groupBy("node").agg(sort_array(collect_set("doc_id")).alias("ids"))
    # Only leaves are searched exhaustively, so keep each larger node as an independent trial.
    trial_key = when(size("ids") > settings.leaf_size, col("node")).alias("own_try")
    distinct_nodes = nodes.groupBy("ids", trial_key).agg(F.min("node").alias("node"))
    with_signatures = distinct_nodes.select(
        "node", explode("ids").alias("doc_id")
    ).join(signatures, "doc_id")
    members_by_node = with_signatures.groupBy("node").agg(
        sort_array(collect_list(struct("doc_id", "signature"))).alias("members")
    )

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            flat_members, links = batch["members"].values, []
            ids = flat_members.field("doc_id").to_numpy()
            tokens = (
                flat_members.field("signature")
                .flatten()
                .to_numpy()
                .reshape(-1, SIGNATURE_TOKENS)
            )
            spans = pairwise(batch["members"].offsets.to_pylist())
            for node, (start, end) in zip(
                batch["node"].to_pylist(), spans, strict=True
            ):
                for pairs in _build_local_subtree(tokens[start:end], node, settings):
                    links.append(ids[start + pairs[:, pairs[0] != pairs[1]]])
            yield to_star_links(np.concatenate(links, axis=1))

    return members_by_node.mapInArrow(link_partition, LINK_SCHEMA)


def find_candidate_links(signatures: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return links connecting candidate pairs among materialized ``(doc_id, signature)`` rows."""
    roots = explode(sequence(lit(1), lit(settings.trees)).cast("array<long>"))
    members = signatures.withColumn("node", roots)
    branching = 1 / settings.threshold
    fits_in_task = col("size") <= settings.task_size
    small_nodes = []
    links = []
    while True:
        assignments = materialize(
            _drop_singleton_nodes(_expand_nodes(members, branching))
        )
        small_nodes.append(assignments.filter(fits_in_task))
        if not assignments.filter(~fits_in_task).count():
            local_links = _link_small_nodes(
                reduce(DataFrame.unionByName, small_nodes), signatures, settings
            )
            return reduce(DataFrame.unionByName, links, local_links)
        pivot_links, members = _extract_pivot_candidates(
            assignments.filter(~fits_in_task), signatures, settings.reach
        )
        links.append(pivot_links)
        branching = settings.deep_branching
