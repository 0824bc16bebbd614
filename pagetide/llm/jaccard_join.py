"""Exact Jaccard similarity self-join of word n-gram sets, using prefix trees distributed across the cluster.

1. Rows with identical sets form an equivalence class, which is deduplicated to its first row, the representative.
2. Sets that share a signature are assigned to the block keyed by the lowest set key with that signature. Similar sets
   always share a signature, and near-duplicates mostly have the same lowest key, so a text is shuffled to few blocks
   and most texts to none.
3. The sets in each block are joined using a prefix tree. A block too large for one tree is partitioned into tiles.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.commonness import PhraseFrequencySketch, sample_excerpts
from pagetide.llm.components import label_components, find_component_roots
from pagetide.llm.frames import (
    join_findings,
    map_batches,
    iter_rows,
    row_key,
    split_by_bloom_filter,
    store,
    iter_text_slices,
    sanitized_text,
    with_arrow_columns,
)
from pagetide.llm.prefix_tree import PrefixTree
from pagetide.llm.shingles import ShingleSets
from pagetide.operators.joins import skew_join

TILE_SETS = 1024

# A large set uses one unit of tile capacity (a place) per this many shingles.
_SHINGLES_PER_PLACE = 512
_EDGE_SCHEMA = "a_id LONG, a_hash LONG, b_id LONG, b_hash LONG"
_EDGES_PER_BATCH = 10_000


class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a single
    shingle. Null or blank texts, which have an empty set, and rows without an id are never linked. Rows that share an
    id are compared by their own text, and repeated rows are ordinary duplicates. The threshold is inclusive. Texts
    are never truncated, and other columns are ignored.

    The constructor eagerly reads the corpus and materializes the blocks. ``tile_sets`` bounds the number of sets per
    tree and does not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        tile_sets: int = TILE_SETS,
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the similarity is 1 to 100 percent."
            )
        self._docs, self._tile_sets = docs, tile_sets
        frequency_sketch = PhraseFrequencySketch.estimate(
            pc.ascii_lower(sample_excerpts(docs)), shingle_words
        )
        self._settings = (shingle_words, percent, frequency_sketch)

        texts = docs.select(row_key().alias("row"), "text")
        profiles = with_arrow_columns(
            texts,
            partial(_compute_set_profiles, *self._settings),
            "n_shingles LONG, digest BINARY, signatures ARRAY<LONG>",
        )
        is_linkable = F.col("row.doc_id").isNotNull() & (F.col("n_shingles") > 0)
        self._rows = store(
            profiles.drop("text").withColumn(
                "digest", F.when(is_linkable, F.col("digest"))
            ),
            "sets",
        )
        classes = self._rows.dropna(subset="digest").groupBy("digest", "n_shingles")
        self._classes = store(
            classes.agg(F.min("row").alias("node"), F.count("*").alias("copies")),
            "classes",
        )
        self._blocks = self._gather_blocks(texts)

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest id in its connected component)."""
        return self._with_roots().select(
            "row.doc_id", "n_shingles", F.col("root.doc_id").alias("component_id")
        )

    def distinct_documents(self) -> DataFrame:
        """Deduplicate the documents, keeping one row with the lowest id from each connected component."""
        row_counts = (
            self._with_roots().dropna(subset="digest").groupBy("row", "root").count()
        )
        duplicates = store(
            row_counts.where((F.col("row") != F.col("root")) | (F.col("count") > 1)),
            "surplus-rows",
        )
        unique_docs = join_findings(self._docs, duplicates.select("row"), "left_anti")
        repeated_roots = store(
            duplicates.where(F.col("row") == F.col("root")).select("row"),
            "repeated-rows",
        )
        if repeated_roots.isEmpty():
            return unique_docs
        return unique_docs.union(
            join_findings(self._docs, repeated_roots, "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``class_id`` (lowest id with an identical set)."""
        rows = skew_join(
            self._rows,
            self._classes.select("digest", "node"),
            ["digest"],
            "left",
            spread_by="row",
        )
        return rows.select(
            "row.doc_id",
            "n_shingles",
            F.coalesce("node", "row")["doc_id"].alias("class_id"),
        )

    def links(self) -> DataFrame:
        """Return each pair of linked classes once, as ``class_id`` and the larger ``other_class_id``.

        A group of n near-duplicates has up to n * n / 2 links. ``components`` avoids enumerating them.
        """
        blocks = self._blocks.withColumns(
            {"open_tiles": F.col("tiles"), "settled": F.lit(False)}
        )
        edges = self._join_in_trees(_pair_tiles(blocks), _all_edges).distinct()
        return edges.select(
            F.col("b.doc_id").alias("class_id"),
            F.col("a.doc_id").alias("other_class_id"),
        )

    def _gather_blocks(self, texts: DataFrame) -> DataFrame:
        """Assign representatives to blocks, returning one row per ``block`` and representative.

        ``node``, ``text``, ``n_shingles`` and ``places`` describe the representative; ``tiles`` and ``smallest``
        describe the block.
        """
        set_key = F.xxhash64("digest").alias("set_key")
        signatures = self._rows.dropna(subset="digest").select(
            set_key, F.explode("signatures").alias("signature")
        )
        key_ranges = signatures.groupBy("signature").agg(
            F.min("set_key").alias("block"), F.max("set_key").alias("last")
        )
        shared_signatures = store(
            key_ranges.where(F.col("block") != F.col("last")).drop("last"),
            "shared-signatures",
        )
        signatures, _ = split_by_bloom_filter(
            signatures, shared_signatures, "signature"
        )
        assignments = (
            signatures.join(shared_signatures, "signature")
            .select("block", "set_key")
            .distinct()
        )

        set_weight = F.least(
            F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE),
            F.lit(max(self._tile_sets // 2, 1)),
        )
        classes = self._classes.select(
            set_key, "node", "n_shingles", set_weight.alias("places")
        )
        members = store(
            assignments.join(classes, "set_key").drop("set_key"), "block-members"
        )
        size_aggs = self._tiles_for(F.sum("places")).alias("tiles"), F.min(
            "n_shingles"
        ).alias("smallest")
        block_sizes = store(members.groupBy("block").agg(*size_aggs), "block-sizes")
        memberships = F.collect_list(
            F.struct(*block_sizes.columns, "n_shingles", "places")
        ).alias("seats")
        blocks_by_node = (
            members.join(block_sizes, "block").groupBy("node").agg(memberships)
        )

        candidates, _ = split_by_bloom_filter(
            texts.select(F.col("row").alias("node"), "text"), members, "node"
        )
        member_texts = store(
            candidates.dropDuplicates(["node"]).join(blocks_by_node, "node"), "blocks"
        )
        return member_texts.select(
            "node", sanitized_text().alias("text"), F.inline("seats")
        )

    def _with_roots(self) -> DataFrame:
        """Return the rows with a ``root`` column holding the lowest row key in their connected component."""
        classes = self._classes.join(self._label_nodes(), "node", "left")
        duplicate_classes = classes.where(
            (F.col("copies") > 1) | F.col("component").isNotNull()
        )
        roots = store(
            duplicate_classes.select(
                "digest", F.coalesce("component", "node").alias("root")
            ),
            "roots",
        )
        rows = skew_join(
            self._rows.drop("signatures"), roots, ["digest"], "left", spread_by="row"
        )
        return rows.withColumn("root", F.coalesce("root", "row"))

    def _label_nodes(self) -> DataFrame:
        """Label each linked ``node`` with its connected ``component``.

        Large blocks are first hash-partitioned into tiles in two independent rounds, which takes linear time and
        connects most of a near-duplicate group. Further links within a block's largest component cannot change the
        result, so only the sets outside it are then compared with all the others, and only if they share enough
        shingles with other sets.
        """
        rounds = F.when(F.col("tiles") > 1, F.array(F.lit(0), F.lit(1))).otherwise(
            F.array(F.lit(0))
        )
        replicated = self._blocks.withColumn("deal", F.explode(rounds))
        tree_id = 2 * F.pmod(
            F.xxhash64("block", "node", "deal"), F.col("tiles")
        ) + F.col("deal")
        labels = label_components(
            self._join_in_trees(replicated.withColumn("tree", tree_id), _spanning_edges)
        )

        large_blocks = self._blocks.where(F.col("tiles") > 1).drop("tiles")
        if large_blocks.isEmpty():
            return labels
        large_blocks = self._without_loners(large_blocks).join(labels, "node", "left")
        large_blocks = large_blocks.withColumn(
            "component", F.coalesce("component", "node")
        )
        component_sizes = large_blocks.groupBy("block", "component").agg(
            F.sum("places").alias("places")
        )
        open_tiles = self._tiles_for(F.sum("places") - F.max("places"))
        tiling_plans = component_sizes.groupBy("block").agg(
            F.max(F.struct("places", "component"))["component"].alias("main"),
            open_tiles.alias("open_tiles"),
            (open_tiles + self._tiles_for(F.max("places"))).alias("tiles"),
        )
        unresolved = large_blocks.join(
            store(tiling_plans.where(F.col("open_tiles") > 0), "open-blocks"), "block"
        )
        paired = _pair_tiles(
            unresolved.withColumn("settled", F.col("component") == F.col("main"))
        )
        return label_components(
            self._join_in_trees(paired, _spanning_edges).union(labels)
        )

    def _without_loners(self, sets: DataFrame) -> DataFrame:
        """Prune ``sets`` that cannot reach the threshold because too many of their shingles occur in no other set.

        This applies the similarity upper bound at the root of all their prefix trees. It removes unrelated texts that
        only share a common passage, and copies edited too heavily to match.
        """
        width, percent, _ = self._settings
        texts = sets.select("node", "text").dropDuplicates(["node"])
        shingled = with_arrow_columns(
            texts,
            lambda batch: [ShingleSets.of(batch, width).lists()],
            "shingles ARRAY<LONG>",
        )
        by_shingle = shingled.select(
            "node.*", F.explode("shingles").alias("shingle")
        ).groupBy("shingle")
        node_key = F.struct(
            *(F.min(name).alias(name) for name in ("doc_id", "text_hash"))
        ).alias("node")
        exclusive_counts = (
            by_shingle.agg(F.count("*").alias("sets"), node_key)
            .where("sets = 1")
            .groupBy("node")
            .count()
        )
        max_overlap = F.col("n_shingles") - F.zeroifnull("count")
        min_union = F.col("n_shingles") + F.greatest(
            F.col("smallest") - max_overlap, F.lit(0)
        )
        with_counts = sets.join(
            store(exclusive_counts, "private-shingles"), "node", "left"
        )
        return with_counts.where(100 * max_overlap >= percent * min_union).drop("count")

    def _join_in_trees(self, sets: DataFrame, report: Callable) -> DataFrame:
        """Self-join the sets in each ``block`` and ``tree``, using ``report`` to turn matches into edges ``(a, b)``."""
        partitioned = sets.select("block", "tree", "node.*", "text").repartition(
            "block", "tree"
        )
        sorted_sets = partitioned.sortWithinPartitions(
            "block", "tree", "doc_id", "text_hash"
        )
        edges = map_batches(
            sorted_sets, partial(_join_trees, *self._settings, report), _EDGE_SCHEMA
        )
        return edges.selectExpr(
            *(
                f"struct({side}_id AS doc_id, {side}_hash AS text_hash) AS {side}"
                for side in "ab"
            )
        )

    def _tiles_for(self, total_weight: Column) -> Column:
        return F.ceil(total_weight / self._tile_sets)


def _pair_tiles(sets: DataFrame) -> DataFrame:
    """Replicate sets into one ``tree`` per pair of tiles in their block, skipping pairs where both are ``settled``."""
    tiles = F.col("tiles")
    open_tiles = F.col("open_tiles")
    node_hash = F.xxhash64("node")
    tile = F.when(
        F.col("settled"), open_tiles + F.pmod(node_hash, tiles - open_tiles)
    ).otherwise(F.pmod(node_hash, open_tiles))
    partner_tiles = F.sequence(
        F.lit(0), F.when(F.col("settled"), open_tiles).otherwise(tiles) - 1
    )
    paired = sets.withColumn("tile", tile).withColumn(
        "partner", F.explode(partner_tiles)
    )
    # A tree self-joins all its sets, so a tile is paired with itself only when it is the block's only tile.
    required_pairs = paired.where((F.col("tile") != F.col("partner")) | (tiles == 1))
    return required_pairs.withColumn(
        "tree", F.least("tile", "partner") * tiles + F.greatest("tile", "partner")
    )


def _compute_set_profiles(
    width: int, percent: int, commonness: PhraseFrequencySketch, texts: pa.Array
) -> tuple:
    sets = ShingleSets.of(texts, width)
    return (
        sets.sizes(),
        list(map(xxhash.xxh3_128_digest, sets.split())),
        sets.signatures(percent, commonness),
    )


def _join_trees(
    width: int,
    percent: int,
    commonness: PhraseFrequencySketch,
    report: Callable,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    rows = (
        (*keys, shingles)
        for batch in iter_text_slices(batches)
        for keys, shingles in zip(
            iter_rows([batch.drop_columns("text")]),
            ShingleSets.of(batch["text"], width).split(),
        )
    )
    edges, buffered_count = [], 0
    for _, members in groupby(rows, key=itemgetter(0, 1)):
        _, _, doc_ids, text_hashes, sets = zip(*members)
        nodes = np.array([doc_ids, text_hashes], np.int64)
        src, dst = report(PrefixTree(sets, commonness).join(percent), len(sets))
        edges.append(np.vstack([nodes[:, src], nodes[:, dst]]))
        buffered_count += len(src) + 1
        if buffered_count >= _EDGES_PER_BATCH:
            yield np.hstack(edges)
            edges, buffered_count = [], 0
    if edges:
        yield np.hstack(edges)


def _all_edges(
    found: Iterable[tuple[int, np.ndarray]], size: int
) -> tuple[np.ndarray, np.ndarray]:
    encoded_edges = [
        np.maximum(node, neighbors) * size + np.minimum(node, neighbors)
        for node, neighbors in found
    ]
    return np.divmod(np.concatenate([np.empty(0, np.int64), *encoded_edges]), size)


def _spanning_edges(
    found: Iterable[tuple[int, np.ndarray]], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root set to its component root (the lowest index), preserving connectivity."""
    roots = find_component_roots(*_all_edges(found, size), size)
    non_roots = np.flatnonzero(roots != np.arange(size))
    return non_roots, roots[non_roots]
