"""Near-duplicate detection by Jaccard similarity of word shingles.

1. Sketch each text once. Texts with identical sets are represented by their lowest ``doc_id``.
2. Run a chosen-path join on the sketches to group the representatives into candidate clusters.
3. Re-read only the clustered texts and verify their links against the full shingle sets.

Pairs are only materialized as a bounded matrix within a task, which emits one link per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfrank.llm import shingles
from shelfrank.llm.arrays import batch_slices
from shelfrank.llm.chosen_path import JoinSettings, find_candidate_links
from shelfrank.llm.components import LINK_SCHEMA, connected_components, component_roots
from shelfrank.llm.frames import (
    WORD,
    map_column,
    materialize_lookup,
    stored,
    text_or_empty,
)
from shelfrank.operators.skew import join_lookup
from shelfrank.session import materialize

# Block size in typical documents. Longer ones count once per _TYPICAL_SHINGLE_COUNT shingles.
BLOCK_DOCUMENTS = 500
_TYPICAL_SHINGLE_COUNT = 1000

# Roles of texts in a large cluster. Only _OPEN texts need comparisons within their own role.
_ROLES = _OPEN, _ALOOF, _CORE = range(3)


def _exact_threshold(settings: JoinSettings) -> Fraction:
    return Fraction(settings.threshold).limit_denominator(10**6)


def _verify_candidates(tiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compare full shingle sets per tile, and link each text to the lowest id in its component."""
    threshold = _exact_threshold(settings)

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        shingle_sets = shingles.shingle_sets(
            tile["text"].combine_chunks(), settings.shingle_words
        )
        intersection = shingles.intersection_sizes(shingle_sets)
        union = (
            intersection.diagonal()[:, None] + intersection.diagonal() - intersection
        )
        ids = tile["doc_id"].to_numpy()
        roots = ids[
            component_roots(
                threshold.denominator * intersection >= threshold.numerator * union
            )
        ]
        return pa.table({"doc_id": ids[ids != roots], "root": roots[ids != roots]})

    tile_texts = tiles.select("cluster", "tile", "doc_id", "text")
    return tile_texts.groupBy("cluster", "tile").applyInArrow(verify_tile, LINK_SCHEMA)


def _adjacent_block_tiles(texts: DataFrame) -> DataFrame:
    """Pair consecutive blocks into tiles. A cluster of one or two blocks forms a single tile.

    Blocks are assigned by hash, so this chain is enough to connect a large near-duplicate group.
    """
    block = pmod(xxhash64("doc_id"), "blocks")
    last_tile = greatest(col("blocks") - 2, lit(0))
    tiles = sequence(greatest(block - 1, lit(0)), least(block, last_tile))
    return texts.withColumn("tile", explode(tiles))


def _unresolved_cluster_texts(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Materialize the texts of clusters with multiple groups, adding a unique ``holder`` id.

    ``is_core`` marks the texts in each cluster's largest group.
    """
    grouped = texts.join(groups, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    weights = grouped.groupBy("cluster", "root").agg(F.sum("weight").alias("weight"))
    core_groups = weights.groupBy("cluster").agg(
        F.max(struct("weight", "root"))["root"].alias("core"),
        count("*").alias("n_groups"),
    )
    unresolved = join_lookup(
        grouped, core_groups.filter("n_groups > 1"), "cluster"
    ).selectExpr("cluster", "doc_id", "text", "weight", "root = core AS is_core")
    return stored(unresolved.withColumn("holder", monotonically_increasing_id()))


def _count_private_shingles(texts: DataFrame, size: int) -> DataFrame:
    """Return ``n_private`` and ``n_shingles`` for each ``holder`` with shingles unique to it."""

    def extract_holders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch["text"]):
                yield shingles.find_unique_holders(
                    batch["text"][rows], batch["holder"][rows], size
                )

    shingle_holders = texts.select("holder", "text").mapInArrow(
        extract_holders, shingles.HOLDER_SCHEMA
    )
    shingle_counts = shingle_holders.groupBy("shingle").agg(
        count("*").alias("times"),
        *(F.max(name).alias(name) for name in ("holder", "n_shingles")),
    )
    private_shingles = shingle_counts.filter("times = 1 AND holder IS NOT NULL")
    return private_shingles.groupBy("holder", "n_shingles").agg(
        count("*").alias("n_private")
    )


def _with_roles(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add a ``role`` column, and prune texts that cannot match any other.

    A private shingle (one unique to a text) adds to every union but to no intersection. At
    threshold t, a text whose private fraction exceeds 1 - t cannot match anything. Two texts whose
    private fractions both exceed (1 - t) / (1 + t) cannot match each other and are marked
    ``_ALOOF``. This covers most pages generated from a shared template.
    """
    numerator, denominator = _exact_threshold(settings).as_integer_ratio()
    n_private = col("n_private")
    scaled_limit = (denominator - numerator) * col("n_shingles")
    role = (
        when(col("is_core"), _CORE)
        .when(denominator * n_private > scaled_limit, None)
        .when((denominator + numerator) * n_private > scaled_limit, _ALOOF)
        .otherwise(_OPEN)
    )
    with_counts = texts.join(
        stored(_count_private_shingles(texts, settings.shingle_words)), "holder", "left"
    )
    return with_counts.withColumn("role", role).dropna(subset="role")


def _remaining_tiles(texts: DataFrame, block_documents: int) -> DataFrame:
    """Build two-block tiles covering every pair in a cluster whose roles require a comparison."""
    block_counts = (
        expr(f"ceil(sum(IF(role = {r}, weight, 0)) / {block_documents})")
        for r in _ROLES
    )
    layouts = texts.groupBy("cluster").agg(array(*block_counts).alias("layout"))
    with_blocks = join_lookup(texts, layouts, "cluster").selectExpr(
        "cluster",
        "doc_id",
        "text",
        "aggregate(slice(layout, 1, role), 0L, (total, more) -> total + more) AS first_own",
        "first_own + pmod(hash(doc_id), layout[role]) AS block",
        f"IF(role = {_OPEN}, block, first_own) AS first_spared",
        f"IF(role = {_OPEN}, 1, layout[role]) AS spared",
        "aggregate(layout, 0L, (total, more) -> total + more) - spared AS partners",
    )
    replicated = with_blocks.filter("partners > 0").withColumn(
        "nth", expr("explode(sequence(0, partners - 1))")
    )
    partner_block = expr("nth + IF(nth < first_spared, 0, spared)")
    return replicated.withColumn("tile", sort_array(array("block", partner_block)))


def _link_sets(
    texts: DataFrame,
    representatives: DataFrame,
    settings: JoinSettings,
    block_documents: int,
) -> DataFrame:
    """Return the ``root`` of each representative linked, directly or transitively, to a lower id."""
    candidates = connected_components(
        find_candidate_links(representatives.select("doc_id", "signature"), settings)
    )
    members = candidates.selectExpr(
        "root AS cluster", "explode(array(doc_id, root)) AS doc_id"
    )
    weight = ceil(col("n_shingles") / _TYPICAL_SHINGLE_COUNT)
    weights = representatives.select("doc_id", weight.alias("weight"))
    members = stored(members.distinct().join(weights, "doc_id"))
    clusters = members.groupBy("cluster").agg(
        ceil(F.sum("weight") / block_documents).alias("blocks")
    )
    members = materialize_lookup(join_lookup(members, clusters, "cluster"))
    non_blank = texts.filter(col("text").rlike(WORD))
    texts = materialize(join_lookup(non_blank, members, "doc_id").distinct())

    groups = connected_components(
        _verify_candidates(_adjacent_block_tiles(texts), settings)
    )
    if not members.filter("blocks > 2").count():
        return groups
    unresolved = _unresolved_cluster_texts(texts.filter("blocks > 2"), groups)
    if unresolved.isEmpty():
        return groups
    tiles = _remaining_tiles(_with_roles(unresolved, settings), block_documents)
    return connected_components(groups.unionByName(_verify_candidates(tiles, settings)))


def group_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    *,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked if the Jaccard similarity of their shingles, with A-Z lowercased, is at
    least the threshold. ``component_id`` is the lowest ``doc_id`` in the connected component, and
    only that document is ``kept``. There are no false positives, and a true link is missed with
    probability at most ``1 - settings.recall``.

    Texts are never truncated. Null or blank texts are left unlinked and kept, as are rows with a
    null ``doc_id``, whose component is null. Rows with the same ``doc_id`` share their links.
    Other columns are ignored.

    Cost is linear in the size of a group of exact duplicates, near duplicates, or texts that each
    add unique words to a shared template. It is quadratic only for similar but unlinked texts with
    almost no unique shingles, and that work is distributed over two-block tiles.
    ``block_documents`` sets the block size and never affects the result.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketch = map_column(
        lambda column: shingles.compute_sketches(column, settings.shingle_words),
        "text",
        shingles.SKETCH_SCHEMA,
    )
    sketches = materialize(
        texts.select("doc_id", sketch.alias("s")).select("doc_id", "s.*")
    )
    representatives = materialize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )

    roots = representatives.join(
        _link_sets(texts, representatives, settings, block_documents), "doc_id", "left"
    )
    roots_by_digest = roots.select("digest", coalesce("root", "doc_id").alias("root"))
    component = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
    return join_lookup(sketches, roots_by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )
