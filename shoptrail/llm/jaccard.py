"""An exact Jaccard similarity self-join on word shingles, using parity sketches.

Each shingle flips one bit of its text's sketch, so the Hamming distance of two sketches is at most
the size of the two sets' symmetric difference. The threshold gives an upper bound, ``reach``, on
that difference. Sketches in one size band are split into the same blocks, so at most ``reach``
blocks can differ. By the pigeonhole principle, two similar texts therefore share a block among the
``reach + 1`` rarest of each. This prefix filter keeps boilerplate from producing candidates.

Texts that share a block are never joined pairwise. They are grouped by a pivot text and split into
tiles of bounded size. Each tile compares sketches, verifies the shingle sets, skips pairs that are
already connected and emits one edge per text. This preserves the connected components; use
``similar_pairs`` to list every matching pair. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import or_zero, union_all
from shoptrail.llm.batches import (
    to_list_array,
    map_batches,
    sizes_to_offsets,
    run_starts,
)
from shoptrail.llm.expressions import WHITE_SPACE, or_empty, to_utf8_bytes
from shoptrail.llm.frames import (
    PASSTHROUGH_COLUMN,
    StagingArea,
    pack_passthrough,
    fits_broadcast,
    keep,
    ordering_id,
    unpack_passthrough,
)
from shoptrail.llm.hashing import hash_range_index, window_hashes, word_hashes
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import salted_join

# Per-text overhead, in shingles, when sizing a tile. This also caps the number of texts per tile.
_TEXT_WEIGHT = 256
# Size of one text key in a broadcast hash table.
_KEY_BYTES = 96
_PAIR_COLUMNS = ("one_id", "other_id", "jaccard")


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle is
    treated as a single shingle, and a text without words matches nothing.
    ``tile_shingles`` only controls how work is partitioned and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_shingles: int = 100_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and sketches a similarity above 50 percent."
            )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words, offsets = word_hashes([text.lower() for text in texts])
        windows = window_hashes(words, self.shingle_words)
        sets = []
        for start, stop in pairwise(offsets.tolist()):
            if stop - start < self.shingle_words:
                sets.append(window_hashes(words[start:stop], stop - start))
            else:
                shingles = np.sort(windows[start : stop - self.shingle_words + 1])
                sets.append(shingles[run_starts(shingles)])
        return sets

    def bands(self, size: int) -> range:
        """Return the size bands to search for matches. A pair is found in the smaller set's band."""
        min_match_size = -(-size * self.percent // 100)
        return range(max(min_match_size.bit_length(), 1), size.bit_length() + 1)

    def reach(self, smaller_size: int) -> int:
        """Return the maximum size of a matching pair's symmetric difference."""
        return smaller_size * (100 - self.percent) // self.percent

    def allows(self, difference: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Check whether sets match, given their symmetric difference and the sum of their sizes."""
        return (100 + self.percent) * difference <= (100 - self.percent) * total_size


def similarity_components(
    documents: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size`` to the documents.

    Each connected component of the similarity graph is identified by its smallest ``doc_id``, and
    its size is its row count. A null or blank text is a singleton component. Duplicate rows match
    like any other exact duplicates. ``component_id`` is null only if all of its ids are null.
    """
    keyed_df = pack_passthrough(documents, "doc_id", "text").withColumn(
        "key", _text_key()
    )
    clusters_df = _cluster_distinct_texts(documents, similarity)
    return unpack_passthrough(
        salted_join(
            keyed_df,
            clusters_df,
            ["key"],
            "left",
            left_rows="copies",
            salt_by=["doc_id"],
        ),
        documents,
        n_shingles=or_zero("size"),
        component_id=F.coalesce("component_id", "doc_id"),
        component_size=F.coalesce("component_size", F.lit(1)),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the ``similarity_components``."""
    canonical_df = _cluster_distinct_texts(documents, similarity).filter(
        F.col("key") == F.col("first.key")
    )
    canonical_df = canonical_df.select(
        "first.doc", "key", F.lit(True).alias("is_first")
    )
    dedup_window = Window.partitionBy("doc", "key").orderBy(
        F.col(PASSTHROUGH_COLUMN).cast("string")
    )
    is_blank = ~or_empty("text").rlike(f"[^{WHITE_SPACE}]")
    deduplicated_df = (
        pack_passthrough(documents, "doc_id", "text")
        .select("*", ordering_id(), _text_key().alias("key"))
        .join(canonical_df, ["doc", "key"], "left")
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(is_blank | F.col("is_first") & (F.col("copy") == 1))
    )
    return unpack_passthrough(deduplicated_df, documents)


class SimilarPairs(NamedTuple):
    """``pairs`` has ``one_id <= other_id`` and ``jaccard`` for each matching pair of distinct texts.

    A text is identified by the smallest id among its exact duplicates. ``members`` maps the
    ``doc_id`` of every non-blank row to that ``text_id``.
    """

    pairs: DataFrame
    members: DataFrame


def similar_pairs(
    documents: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> SimilarPairs:
    """Return all matching pairs of distinct texts.

    Exact duplicates add no pairs, but n near-duplicates of one text can produce n^2 / 2.
    Null and blank texts are excluded. A text whose rows all lack an id gets a null id.
    """
    keyed_df = _with_text_key(documents)
    with StagingArea(documents.sparkSession) as staging:
        sketches_df = _sketches(keyed_df, similarity, staging)
        texts_df = keep(
            sketches_df.select("key", "doc_id", "copies").distinct(), "texts"
        )
        pairs_df = _Tiling(
            _find_candidates(sketches_df, staging), keyed_df, similarity, staging
        ).all_pairs()
        for side in ("one", "other"):
            ids_df = texts_df.select("key", "doc_id").toDF(side, f"{side}_id")
            pairs_df = salted_join(
                staging.stage(pairs_df, "pairs"), ids_df, [side], "left"
            )
        sorted_ids = F.array_sort(F.array("one_id", "other_id"))
        pairs_df = keep(
            pairs_df.select(sorted_ids[0], sorted_ids[1], "jaccard").toDF(
                *_PAIR_COLUMNS
            ),
            "similar-pairs",
        )
    texts_df = texts_df.withColumnRenamed("doc_id", "text_id")
    members_df = salted_join(
        keyed_df.drop("text"), texts_df, ["key"], left_rows="copies"
    )
    return SimilarPairs(pairs_df, members_df.select("doc_id", "text_id"))


def _text_key() -> Column:
    return F.substring(F.unhex(F.sha2(to_utf8_bytes("text"), 256)), 1, 16)


def _with_text_key(documents: DataFrame) -> DataFrame:
    return documents.select(
        _text_key().alias("key"), "doc_id", to_utf8_bytes("text").alias("text")
    )


def _distinct_texts(keyed_df: DataFrame) -> DataFrame:
    """Deduplicate texts by key. Partial aggregation merges duplicates before the shuffle."""
    return keyed_df.groupBy("key").agg(
        F.any_value("text").alias("text"),
        F.min("doc_id").cast("long").alias("doc_id"),
        F.count("*").alias("copies"),
    )


def _cluster_distinct_texts(
    documents: DataFrame, similarity: SimilarityRule
) -> DataFrame:
    """Return the ``key``, ``size``, ``copies`` and component of each distinct non-blank text."""
    keyed_df = _with_text_key(documents)
    with StagingArea(documents.sparkSession) as staging:
        sketches_df = _sketches(keyed_df, similarity, staging)
        tiling = _Tiling(
            _find_candidates(sketches_df, staging), keyed_df, similarity, staging
        )
        leaders_df = connected_components(tiling.spanning_links())
        members_df = (
            sketches_df.select("key", "doc_id", "copies", "size")
            .distinct()
            .join(leaders_df.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("leader", F.coalesce("leader", "key"))
        )
        members_df = staging.stage(members_df, "members")
        components_df = members_df.groupBy("leader").agg(
            F.min("doc_id").alias("component_id"),
            F.sum("copies").alias("component_size"),
            F.min(F.struct(ordering_id(), "key")).alias("first"),
            F.count("*").alias("n_texts"),
        )
        clusters_df = salted_join(
            members_df, components_df, ["leader"], left_rows="n_texts"
        )
        return keep(clusters_df.drop("doc_id", "leader", "n_texts"), "classes")


def _sketches(
    keyed_df: DataFrame, similarity: SimilarityRule, staging: StagingArea
) -> DataFrame:
    sketches_df = map_batches(
        _distinct_texts(keyed_df),
        partial(_build_band_sketches, similarity=similarity),
        "key binary, doc_id long, copies long, size long, reach long, blocks array<long>",
    )
    extra_columns = {
        "sketch": F.monotonically_increasing_id(),
        "n_blocks": F.size("blocks"),
    }
    return staging.stage(sketches_df.withColumns(extra_columns), "sketches")


def _build_band_sketches(texts: pa.RecordBatch, similarity: SimilarityRule) -> dict:
    """Build one row per text and band, containing the sketch's non-empty blocks.

    A block's join key is the XOR of its shingle hashes. Blocks with the same shingles always have
    the same key, and collisions between different blocks are extremely unlikely.
    """
    rows, blocks = [], [np.empty(0, np.uint64)]
    for row_index, shingles in enumerate(
        similarity.shingle_sets(texts["text"].to_pylist())
    ):
        for band in similarity.bands(len(shingles)):
            max_size = 2**band - 1
            max_difference = similarity.reach(min(len(shingles), max_size))
            # Use more blocks than the pigeonhole bound requires, so that rare ones can be selected.
            block_indices = hash_range_index(
                shingles, similarity.reach(max_size) * 4 // 3 + 16
            )
            block_keys = np.bitwise_xor.reduceat(shingles, run_starts(block_indices))
            if len(block_keys) <= max_difference:
                # Add a sentinel key, since two sketches this sparse may share only empty blocks.
                block_keys = np.append(block_keys, np.uint64(0))
            blocks.append(block_keys + np.uint64(band))
            rows.append((row_index, len(shingles), max_difference, len(block_keys)))
    row_index, size, max_difference, n_blocks = (
        np.array(rows, np.int64).reshape(-1, 4).T
    )
    return {
        name: texts[name].take(row_index) for name in ("key", "doc_id", "copies")
    } | {
        "size": size,
        "reach": max_difference,
        "blocks": to_list_array(
            np.concatenate(blocks).view(np.int64), sizes_to_offsets(n_blocks)
        ),
    }


def _find_candidates(sketches_df: DataFrame, staging: StagingArea) -> DataFrame:
    """Apply the prefix filter: pair each text with the ``pivot`` of every rare block it shares.

    For any two matching texts, either one is the other's pivot or they have a pivot in common.
    """
    blocks_df = sketches_df.select("sketch", F.explode("blocks").alias("block"))
    block_counts_df = blocks_df.groupBy("block").agg(F.count("*").alias("holders"))
    shared_df = staging.stage(
        block_counts_df.filter(F.col("holders") > 1), "shared-blocks"
    )
    postings_df = staging.stage(
        salted_join(blocks_df, shared_df, ["block"], left_rows="holders"), "held-blocks"
    )

    # Blocks unique to a text are the rarest, so they take the first positions in its prefix.
    sketch_window = Window.partitionBy("sketch")
    probes_df = (
        postings_df.join(sketches_df.drop("blocks"), "sketch")
        .withColumn("private", F.col("n_blocks") - F.count("*").over(sketch_window))
        .withColumn(
            "rank",
            F.col("private")
            + F.row_number().over(sketch_window.orderBy("holders", "block")),
        )
        .filter(F.col("rank") <= F.col("reach") + 1)
    )
    probes_df = staging.stage(
        probes_df.select("block", "key", "size", "private"), "probes"
    )
    # The text with the fewest unique blocks is the most likely original among near-duplicates.
    pivots_df = probes_df.groupBy("block").agg(
        F.min(F.struct("private", "key"))["key"].alias("pivot"),
        F.count("*").alias("members"),
    )
    pivots_df = staging.stage(pivots_df.filter(F.col("members") > 1), "pivots")
    candidates_df = salted_join(
        probes_df, pivots_df, ["block"], left_rows="members"
    ).select("pivot", "key", "size")
    return staging.stage(
        candidates_df.filter(F.col("key") != F.col("pivot")).distinct(), "neighbours"
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


class _Tiling:
    """Partitions each pivot's candidates into tiles of bounded size, each including the pivot."""

    def __init__(
        self,
        candidates_df: DataFrame,
        keyed_df: DataFrame,
        rule: SimilarityRule,
        staging: StagingArea,
    ):
        self._rule, self._steps = rule, staging
        self._placed = self._divided(candidates_df, "tile", "tiles")
        member_key = F.explode(F.array("key", "pivot")).alias("key")
        self._seats = self._placed.select(
            "pivot", "tile", "tiles", member_key
        ).distinct()
        self._texts = staging.stage(
            _look_up_texts(self._seats.select("key").distinct(), keyed_df), "texts"
        )

    def spanning_links(self) -> DataFrame:
        """Return edges ``one, other`` with the same components as the full similarity graph.

        Each tile is first processed independently. If a pivot has several tiles, candidates not
        yet connected to it are then compared against all of them, in batches of bounded size.
        """
        staging = self._steps
        schema = "pivot binary, key binary, root binary"
        members_df = self._seats.withColumns(
            {"root": F.col("key"), "probes": F.lit(True)}
        )
        roots_df = staging.stage(
            self._in_tiles(members_df, ["tile"], _merge_tile_components, schema),
            "roots",
        )

        multi_tile_df = self._placed.filter(F.col("tiles") > 1).join(
            roots_df, ["pivot", "key"]
        )
        unmatched_df = staging.stage(
            multi_tile_df.filter(F.col("root") != F.col("pivot")), "strays"
        )
        if not unmatched_df.isEmpty():
            unmatched_df = self._divided(unmatched_df, "party", "parties")
            member_cols = ("pivot", "key", "root")
            probes_df = unmatched_df.select(
                *member_cols, "party", _explode_range("tiles").alias("tile")
            )
            targets_df = salted_join(
                multi_tile_df,
                unmatched_df.select("pivot", "parties").distinct(),
                ["pivot"],
            )
            targets_df = targets_df.select(
                *member_cols, "tile", _explode_range("parties").alias("party")
            )
            cross_tile_df = union_all(
                [probes_df.withColumn("probes", F.lit(True)), targets_df]
            ).fillna(False)
            cross_tile_df = staging.stage(cross_tile_df, "visits")
            roots_df = roots_df.union(
                self._in_tiles(
                    cross_tile_df, ["tile", "party"], _merge_tile_components, schema
                )
            )
        edges_df = roots_df.filter(F.col("key") != F.col("root"))
        return edges_df.select(
            F.col("key").alias("one"), F.col("root").alias("other")
        ).distinct()

    def all_pairs(self) -> DataFrame:
        """Return ``one, other, jaccard`` for every match by comparing each pivot's tiles pairwise."""
        tile_pairs_df = self._seats.withColumn("guest", _explode_range("tiles"))
        tile_pairs_df = tile_pairs_df.withColumn(
            "meeting", F.array_sort(F.array("tile", "guest"))
        )
        schema = "one binary, other binary, jaccard double"
        return self._in_tiles(
            tile_pairs_df, ["meeting"], _find_tile_pairs, schema
        ).distinct()

    def _divided(self, df: DataFrame, bucket_col: str, n_buckets_col: str) -> DataFrame:
        """Hash each pivot's rows into buckets, adding the bucket count and each row's bucket."""
        n_buckets = F.sum(F.col("size") + _TEXT_WEIGHT) / self._rule.tile_shingles
        counts_df = df.groupBy("pivot").agg(
            F.ceil(n_buckets).alias(n_buckets_col), F.count("*").alias("rows")
        )
        with_counts_df = salted_join(df, counts_df, ["pivot"], left_rows="rows").drop(
            "rows"
        )
        bucketed_df = with_counts_df.withColumn(
            bucket_col, F.pmod(F.xxhash64("key"), F.col(n_buckets_col))
        )
        return self._steps.stage(bucketed_df, n_buckets_col)

    def _in_tiles(
        self, members_df: DataFrame, tile: list[str], func: Callable, schema: str
    ) -> DataFrame:
        rule = self._rule
        tiles = salted_join(members_df, self._texts, ["key"], "left").groupBy(
            "pivot", *tile
        )
        return tiles.applyInArrow(lambda table: func(table, rule), schema)


def _look_up_texts(lookup_keys_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Look up the ``text`` for each ``key``. Small key sets are broadcast to filter during the scan."""
    if fits_broadcast(lookup_keys_df, _KEY_BYTES):
        texts_df = _distinct_texts(
            keyed_df.join(F.broadcast(lookup_keys_df), "key", "left_semi")
        )
    else:
        texts_df = _distinct_texts(keyed_df).join(lookup_keys_df, "key", "left_semi")
    return texts_df.select("key", "text")


def parity_sketches(shingle_sets: Sequence[np.ndarray], width: int) -> np.ndarray:
    """Build a sketch of ``width`` 64-bit words for each set, flipping one bit per shingle."""
    sketches = np.zeros((len(shingle_sets), width), np.uint64)
    shingles = np.concatenate(shingle_sets)
    row_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(hashes) for hashes in shingle_sets]
    )
    np.bitwise_xor.at(
        sketches, (row_indices, hash_range_index(shingles, width)), 1 << (shingles & 63)
    )
    return sketches


class _TileComparator:
    """Compares the texts in a tile using their shingle sets and parity sketches."""

    def __init__(self, tile: pa.Table, rule: SimilarityRule):
        self._rule = rule
        self._sets = rule.shingle_sets(tile["text"].to_pylist())
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._sketches = parity_sketches(self._sets, int(self._sizes.mean()) // 8 + 1)

    def candidates(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the ``other_indices`` that pass the sketch and size filters against ``index``."""
        differing_bits = np.bitwise_count(
            self._sketches[other_indices] ^ self._sketches[index]
        )
        size = self._sizes[index]
        other_sizes = self._sizes[other_indices]
        min_difference = np.maximum(
            differing_bits.sum(axis=1, dtype=np.int64), abs(other_sizes - size)
        )
        return other_indices[self._rule.allows(min_difference, other_sizes + size)]

    def verified(self, index: int, other_index: int) -> float:
        """Return the Jaccard similarity of two texts, or 0 if it is below the threshold."""
        difference = len(
            np.setxor1d(self._sets[index], self._sets[other_index], assume_unique=True)
        )
        total_size = self._sizes[index] + self._sizes[other_index]
        return (
            self._rule.allows(difference, total_size)
            * (total_size - difference)
            / (total_size + difference)
        )


def _merge_tile_components(tile: pa.Table, rule: SimilarityRule) -> pa.Table:
    """Merge the component (``root``) of each text flagged in ``probes`` with those of its matches."""
    # Sort the pivot to the front so that it probes first and remains the root of its component.
    tile = tile.take(pc.sort_indices(pc.not_equal(tile["root"], tile["pivot"])))
    comparator = _TileComparator(tile, rule)
    labels = pc.index_in(tile["root"], tile["root"]).to_numpy().copy()
    for i in np.flatnonzero(tile["probes"].to_numpy()):
        for j in comparator.candidates(i, np.flatnonzero(labels != labels[i])):
            if labels[j] != labels[i] and comparator.verified(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels[labels == high] = low
    return tile.select(["pivot", "key"]).append_column(
        "root", tile["root"].take(labels)
    )


def _find_tile_pairs(tile: pa.Table, rule: SimilarityRule) -> pa.Table:
    tile = tile.group_by(["key", "text"]).aggregate([]).sort_by("key")
    comparator = _TileComparator(tile, rule)
    keys = tile["key"].to_pylist()
    pairs = [
        {"one": keys[i], "other": keys[j], "jaccard": jaccard}
        for i in range(len(keys))
        for j in comparator.candidates(i, np.arange(i + 1, len(keys)))
        if (jaccard := comparator.verified(i, j))
    ]
    types = {"one": pa.binary(), "other": pa.binary(), "jaccard": pa.float64()}
    return pa.Table.from_pylist(pairs, pa.schema(types))
