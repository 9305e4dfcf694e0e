"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document stores a segment tree whose leaves are chunks of whole pre-tokens and whose nodes sum
character and token counts. The character counts locate the leaf containing an edit. The text is
pre-tokenized from just before the edit until a pre-token boundary realigns with the end of an
existing leaf. Only the affected leaves are re-encoded, and only their ancestors are updated.
"""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import or_zero
from shoptrail.llm.batches import map_batches, sizes_to_offsets
from shoptrail.llm.byte_pairs import LOOKAHEAD, BytePairCodec, pre_token_at, pre_tokens
from shoptrail.llm.expressions import to_valid_utf8

COUNTED_SCHEMA = "doc_id long, text string, tree binary, n_tokens long"
# Number of pre-tokens in a new leaf. A leaf is split when edits grow it beyond twice this size.
_PRE_TOKENS_PER_LEAF = 32


def count_tokens(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id``, ``text``, ``tree`` and ``n_tokens``, to store and pass to ``apply_edits``.

    Null text becomes an empty string with no tokens, and malformed UTF-8 is replaced with U+FFFD.
    Null ids and duplicate rows are preserved; other columns are dropped.
    """

    def build_trees(batch: pa.RecordBatch) -> dict:
        pieces_by_doc = [pre_tokens(text) for text in batch["text"].to_pylist()]
        pieces = list(chain.from_iterable(pieces_by_doc))
        prefix_sums = np.stack(
            [sizes_to_offsets(list(map(len, pieces))), codec.encode(pieces)[1]]
        )
        trees = [
            _build_segment_tree(
                np.diff(
                    prefix_sums[:, [*range(start, stop, _PRE_TOKENS_PER_LEAF), stop]]
                )
            )
            for start, stop in pairwise(sizes_to_offsets(list(map(len, pieces_by_doc))))
        ]
        return {"doc_id": batch["doc_id"], "text": batch["text"]} | _serialize_trees(
            trees
        )

    input_df = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    return map_batches(input_df, build_trees, COUNTED_SCHEMA)


def apply_edits(
    counts_df: DataFrame, edits: DataFrame, codec: BytePairCodec
) -> DataFrame:
    """Apply edits and update token counts, adding ``n_tokens_before`` and ``n_chars_encoded``.

    Edits have the columns ``doc_id, sequence, start, length, replacement``. A document's edits are
    applied in ``sequence`` order (nulls first, ties broken by the remaining columns), each to the
    result of the previous one. Duplicate edits are applied again. Positions are zero-based code
    point offsets, clamped to the text bounds. A null start appends, a null length inserts and a
    null replacement deletes. An edit applies to every row with a matching id, and is ignored if
    its id is null or unmatched.
    """

    def apply_batch_edits(batch: pa.RecordBatch) -> dict:
        buffers = list(
            map(_EditBuffer, batch["text"].to_pylist(), batch["tree"].to_pylist())
        )
        for buffer, doc_edits in zip(buffers, batch["edits"].to_pylist()):
            for edit in doc_edits or ():
                buffer.replace(edit["start"], edit["length"], edit["replacement"])
        stale_leaves = [
            (buffer, leaf, chunk)
            for buffer in buffers
            for leaf, chunk in buffer.stale.items()
        ]
        _, offsets = codec.encode(
            [piece for _, _, chunk in stale_leaves for piece in chunk]
        )
        counts = np.diff(
            offsets[sizes_to_offsets([len(chunk) for _, _, chunk in stale_leaves])]
        )
        for (buffer, leaf, _), count in zip(stale_leaves, counts.tolist()):
            _set_leaf(buffer.tokens, leaf, count)
        return {
            "doc_id": batch["doc_id"],
            "text": pa.array([buffer.text for buffer in buffers], pa.string()),
            **_serialize_trees(
                [np.array([buffer.chars, buffer.tokens], "<i4") for buffer in buffers]
            ),
            "n_tokens_before": batch["n_tokens"],
            "n_chars_encoded": np.array(
                [buffer.stale_chars() for buffer in buffers], np.int64
            ),
        }

    edit = F.struct(
        "sequence",
        F.coalesce(F.col("start").cast("long"), F.lit(2**31)).alias("start"),
        or_zero(F.col("length").cast("long")).alias("length"),
        to_valid_utf8("replacement").alias("replacement"),
    )
    edits_by_doc = edits.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(edit)).alias("edits")
    )
    joined_df = counts_df.select("doc_id", "text", "tree", "n_tokens").join(
        edits_by_doc, "doc_id", "left"
    )
    return map_batches(
        joined_df,
        apply_batch_edits,
        f"{COUNTED_SCHEMA}, n_tokens_before long, n_chars_encoded long",
    )


def _build_segment_tree(leaves: np.ndarray) -> np.ndarray:
    """Build character and token sums in heap layout: root at index 1, leaves in the second half."""
    width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
    tree = np.zeros((2, 2 * width), "<i4")
    tree[:, width : width + leaves.shape[1]] = leaves
    while width > 1:
        children = tree[:, width : 2 * width]
        width //= 2
        tree[:, width : 2 * width] = children[:, 0::2] + children[:, 1::2]
    return tree


def _serialize_trees(trees: list[np.ndarray]) -> dict:
    return {
        "tree": pa.array([tree.tobytes() for tree in trees], pa.binary()),
        "n_tokens": np.array([tree[1, 1] for tree in trees], np.int64),
    }


def _set_leaf(sums: list[int], leaf: int, value: int) -> None:
    node = len(sums) // 2 + leaf
    delta = value - sums[node]
    while node and delta:
        sums[node] += delta
        node //= 2


class _EditBuffer:
    """Mutable document state. ``stale`` maps each leaf that needs re-encoding to its pre-tokens."""

    def __init__(self, text: str, tree: bytes):
        self.text = text
        self.chars, self.tokens = np.frombuffer(tree, "<i4").reshape(2, -1).tolist()
        self.stale: dict[int, list[str]] = {}

    def stale_chars(self) -> int:
        return sum(self.chars[len(self.chars) // 2 + leaf] for leaf in self.stale)

    def replace(self, start: int, length: int, replacement: str) -> None:
        start = min(max(start, 0), len(self.text))
        stop = min(start + max(length, 0), len(self.text))
        shift = len(replacement) - (stop - start)
        self.text = self.text[:start] + replacement + self.text[stop:]

        width = len(self.chars) // 2
        first_leaf, position = self._leaf_at(max(start - LOOKAHEAD, 0))
        end_leaf = first_leaf
        old_position = position
        pieces = []
        while (
            end_leaf == first_leaf
            or old_position < stop
            or old_position + shift != position
        ):
            if (
                end_leaf == first_leaf
                or old_position < stop
                or old_position + shift < position
            ):
                old_position += self.chars[width + end_leaf]
                end_leaf += 1
            else:
                pieces.append(pre_token_at(self.text, position))
                position += len(pieces[-1])

        n_leaves = end_leaf - first_leaf
        if len(pieces) > 2 * _PRE_TOKENS_PER_LEAF * n_leaves:
            n_leaves = len(pieces) // _PRE_TOKENS_PER_LEAF
            self._insert_leaves(end_leaf, n_leaves - (end_leaf - first_leaf))
        for i in range(n_leaves):
            chunk = pieces[
                i * len(pieces) // n_leaves : (i + 1) * len(pieces) // n_leaves
            ]
            self.stale[first_leaf + i] = chunk
            _set_leaf(self.chars, first_leaf + i, sum(map(len, chunk)))

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing a character position."""
        node, offset, width = 1, 0, len(self.chars) // 2
        while node < width:
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node - width, offset

    def _insert_leaves(self, index: int, count: int) -> None:
        """Insert ``count`` empty leaves at ``index`` and rebuild the tree without re-encoding."""
        leaves = np.array([self.chars, self.tokens])[:, len(self.chars) // 2 :]
        n_used = max(index, len(np.trim_zeros(leaves[0], "b")))
        leaves = np.insert(leaves[:, :n_used], [index] * count, 0, axis=1)
        self.chars, self.tokens = _build_segment_tree(leaves).tolist()
        self.stale = {
            leaf + count * (leaf >= index): chunk
            for leaf, chunk in self.stale.items()
            if leaf < n_used
        }
