"""Exact substring deduplication: remove long word spans that occur earlier in the corpus.

Texts are split into overlapping passages, and reference passages are partitioned into shards of
bounded size. Each shard's suffix automaton is built once and sent to the tasks that probe it with
passages. Wherever the matching statistics reach the threshold, the maximal span is removed.

Probing every shard with every passage would take quadratic time, so a passage is routed only to
shards containing an earlier passage with a shared fingerprint. Fingerprints only prune candidates;
the automata compare the actual words.
"""

import math
import pickle
from bisect import bisect_left
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    map_batches,
    pack_records,
    segment_positions,
    run_starts,
    unpack_records,
)
from shoptrail.llm.expressions import (
    total_span_length,
    remove_word_spans,
    let,
    merge_spans,
    or_empty_spans,
    span,
    to_utf8_bytes,
    split_words,
)
from shoptrail.llm.frames import (
    DOCUMENT_KEY,
    MAX_BROADCAST_BYTES,
    StagingArea,
    pack_passthrough,
    fits_broadcast,
    document_key_columns,
    keep,
    unpack_passthrough,
)
from shoptrail.llm.hashing import mix64, hash_range_index, window_hashes, word_hashes
from shoptrail.llm.suffix_automaton import SuffixAutomaton
from shoptrail.operators.joins import salted_join

_PASSAGE_KEY = ["doc", "part"]
_READING_ORDER = ("doc", "part", "variant")
_FINGERPRINT_DTYPE = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("part", "<i4")])
_ROUTE_DTYPE = np.dtype(
    [("doc", "<i8"), ("part", "<i4"), ("to_doc", "<i8"), ("to_part", "<i4")]
)
# Input text per bucket. For prose, a reducer holds under a million fingerprints at a time.
_TEXT_BYTES_PER_BUCKET = 4 * 2**20
# Hot shards are salted so that each salt value gets about this many probe passages.
_PROBES_PER_SALT = 1_000
# Upper bound on the pickled size of two states and three transitions, excluding the word itself.
_AUTOMATON_BYTES_PER_WORD = 80


def remove_repeated_spans(
    documents: DataFrame,
    min_words: int = 20,
    passage_words: int = 256,
    shard_passages: int = 64,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove repeated spans from ``text`` and add ``removed_spans`` and ``n_removed`` columns.

    A word is removed if it is in a window of ``min_words`` words that also starts earlier, either
    under a smaller ``doc_id`` or in the same text. Windows are matched against the original input.
    Words are split on ASCII whitespace and compared exactly; spans use zero-based word offsets.

    Null texts and texts shorter than ``min_words`` are unchanged, and null ids sort last. Rows with
    the same id and text are treated as one document and are not matched against each other. If
    different texts share an id, a window common to both counts as earlier in exactly one. The
    other arguments only affect how work is distributed.
    """
    if min_words < 1:
        raise ValueError("A window needs at least one word.")
    keyed_docs = pack_passthrough(documents, "doc_id", "text").select(
        "*", *document_key_columns()
    )
    with StagingArea(documents.sparkSession) as staging:
        routes = staging.stage(
            _build_routes(keyed_docs, min_words, passage_words), "routes"
        )
        required_parts = _broadcast_if_small(
            staging.stage(_required_parts(routes), "wanted"), max_broadcast_bytes
        )
        passages = staging.stage(
            _extract_passages(keyed_docs, required_parts, min_words, passage_words),
            "passages",
        )
        probe_batches = _build_probe_batches(
            routes, passages, shard_passages, max_broadcast_bytes
        )
        matches = map_batches(
            probe_batches,
            partial(
                _find_maximal_matches, min_words=min_words, passage_words=passage_words
            ),
            "doc long, variant long, start long, stop long",
        )
        matched_spans = F.collect_set(span(F.col("start"), F.col("stop"))).alias(
            "spans"
        )
        spans = matches.groupBy(*DOCUMENT_KEY).agg(matched_spans)
        spans = keep(
            spans.withColumn("spans", merge_spans(F.col("spans"))), "repeated-spans"
        )
    removed_spans = or_empty_spans("spans")
    return unpack_passthrough(
        keyed_docs.join(
            _broadcast_if_small(spans, max_broadcast_bytes), DOCUMENT_KEY, "left"
        ),
        documents,
        text=remove_word_spans(F.col("text"), removed_spans),
        removed_spans=removed_spans,
        n_removed=total_span_length(removed_spans),
    )


def _broadcast_if_small(df: DataFrame, max_broadcast_bytes: int) -> DataFrame:
    """Broadcast ``df`` if it fits the size limit, to avoid shuffling document text.

    The size estimate assumes that the last column is an array of small structs.
    """
    row_bytes = 96 + 32 * F.size(df.columns[-1]).cast("long")
    return F.broadcast(df) if fits_broadcast(df, row_bytes, max_broadcast_bytes) else df


def _build_routes(
    documents: DataFrame, min_words: int, passage_words: int
) -> DataFrame:
    """For each repeated fingerprint in a passage, build a route to the passage where it first occurs."""
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_buckets = math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET)

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        """Hash windows and route repeats map-side, so a batch emits each fingerprint only once."""
        hashes, offsets = word_hashes(batch["text"].to_pylist())
        n_windows = np.maximum(np.diff(offsets) - min_words + 1, 0)
        starts = segment_positions(n_windows)
        fingerprints = np.empty(len(starts), _FINGERPRINT_DTYPE)
        fingerprints["hash"] = window_hashes(hashes, min_words)[
            np.repeat(offsets[:-1], n_windows) + starts
        ]
        fingerprints["doc"] = np.repeat(batch["doc"].to_numpy(), n_windows)
        fingerprints["part"] = starts // passage_words
        earliest, routes = _first_occurrences(fingerprints)
        bucket_ids, sizes = np.unique(
            hash_range_index(earliest["hash"], n_buckets), return_counts=True
        )
        n_routes = np.diff(
            np.linspace(0, len(routes), len(bucket_ids) + 1, dtype=np.int64)
        )
        return {
            "bucket": bucket_ids,
            "prints": pack_records(earliest, sizes),
            "routes": pack_records(routes, n_routes),
        }

    def route_bucket(bucket: pa.Table) -> pa.Table:
        """Add cross-batch routes, then repartition all routes by passage for deduplication.

        Many buckets can produce the same route, once per shared window.
        """
        _, cross_batch_routes = _first_occurrences(
            unpack_records(bucket["prints"], _FINGERPRINT_DTYPE)[0]
        )
        routes = np.concatenate(
            [cross_batch_routes, unpack_records(bucket["routes"], _ROUTE_DTYPE)[0]]
        )
        passage_keys = mix64(routes["doc"].astype(np.uint64)) + routes["part"].astype(
            np.uint64
        )
        target_buckets = hash_range_index(mix64(passage_keys), n_buckets)
        bucket_ids, sizes = np.unique(target_buckets, return_counts=True)
        routes = routes.take(np.argsort(target_buckets, kind="stable"))
        return pa.table({"bucket": bucket_ids, "routes": pack_records(routes, sizes)})

    def unpack_distinct_routes(bucket: pa.Table) -> pa.Table:
        routes = _deduplicate_routes(unpack_records(bucket["routes"], _ROUTE_DTYPE)[0])
        return pa.table({name: routes[name].copy() for name in _ROUTE_DTYPE.names})

    texts = documents.select("doc", to_utf8_bytes("text").alias("text"))
    return (
        map_batches(
            texts, fingerprint_batch, "bucket long, prints binary, routes binary"
        )
        .groupBy("bucket")
        .applyInArrow(route_bucket, "bucket long, routes binary")
        .groupBy("bucket")
        .applyInArrow(
            unpack_distinct_routes, "doc long, part int, to_doc long, to_part int"
        )
    )


def _deduplicate_routes(routes: np.ndarray) -> np.ndarray:
    routes = routes.take(
        np.lexsort([routes[name] for name in reversed(_ROUTE_DTYPE.names)])
    )
    return routes.take(run_starts(routes))


def _first_occurrences(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each hash, sorted by hash, and routes to it from later ones."""
    fingerprints = fingerprints.take(np.argsort(fingerprints["hash"]))
    starts = run_starts(fingerprints["hash"])
    counts = np.diff(starts, append=len(fingerprints))
    dup_indices = np.flatnonzero(np.repeat(counts > 1, counts))
    duplicates = fingerprints.take(dup_indices)
    fingerprints[dup_indices] = duplicates.take(
        np.lexsort([duplicates["part"], duplicates["doc"], duplicates["hash"]])
    )

    first = np.repeat(starts[counts > 1], counts[counts > 1])
    later = fingerprints.take(dup_indices[dup_indices != first])
    first = fingerprints.take(first[dup_indices != first])
    endpoints = [later["doc"], later["part"], first["doc"], first["part"]]
    return fingerprints.take(starts), _deduplicate_routes(
        np.rec.fromarrays(endpoints, _ROUTE_DTYPE)
    )


def _required_parts(routes: DataFrame) -> DataFrame:
    """Collect the parts of each ``doc`` that are route endpoints, with an ``is_reference`` flag."""
    endpoints_expr = (
        "stack(2, doc, part, false, to_doc, to_part, true) AS (doc, part, is_reference)"
    )
    return (
        routes.selectExpr(endpoints_expr)
        .groupBy(*_PASSAGE_KEY)
        .agg(F.max("is_reference").alias("is_reference"))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("part", "is_reference")).alias("wanted"))
    )


def _extract_passages(
    documents: DataFrame, required_parts: DataFrame, min_words: int, passage_words: int
) -> DataFrame:
    """Extract the required passages, extending each to cover every window that starts in it."""

    def build_passage(words: Column, part: Column) -> Column:
        word_slice = F.slice(
            words, part["part"] * passage_words + 1, passage_words + min_words - 1
        )
        text = F.array_join(word_slice, " ").cast("binary")
        return part.withField("words", text).withField("n_words", F.size(word_slice))

    passages = let(
        split_words("text"),
        lambda words: F.transform("wanted", lambda part: build_passage(words, part)),
    )
    return documents.join(required_parts, "doc").select(
        *DOCUMENT_KEY, F.inline(passages)
    )


def _build_probe_batches(
    routes: DataFrame,
    passages: DataFrame,
    shard_passages: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Pair each shard's ``automaton`` with batches of probe passages (``visitors``)."""
    references = passages.filter("is_reference")
    size_bound = F.sum(
        F.col("n_words") * _AUTOMATON_BYTES_PER_WORD + F.octet_length("words")
    )
    n_references, automata_bytes = references.agg(F.count("*"), size_bound).first()
    n_shards = math.ceil(n_references / shard_passages) or 1

    def assign_shard(doc_column: str, part_column: str) -> Column:
        return F.pmod(F.xxhash64(doc_column, part_column), F.lit(n_shards)).alias(
            "shard"
        )

    routed = routes.select(*_PASSAGE_KEY, assign_shard("to_doc", "to_part")).distinct()
    probe_counts = routed.groupBy("shard").agg(F.count("*").alias("visits"))
    n_salts = F.ceil(F.col("visits") / _PROBES_PER_SALT)
    probes = (
        salted_join(routed, probe_counts, ["shard"], left_rows="visits")
        .join(passages, _PASSAGE_KEY)
        .groupBy("shard", F.pmod(F.hash(*_PASSAGE_KEY), n_salts).alias("lane"))
        .agg(F.collect_list(F.struct(*_READING_ORDER, "words")).alias("visitors"))
    )
    automata = (
        references.select(assign_shard(*_PASSAGE_KEY), *_READING_ORDER, "words")
        .join(probe_counts, "shard")
        .groupBy("shard")
        .applyInArrow(_build_automaton, "shard long, visits long, automaton binary")
    )
    if (automata_bytes or 0) <= max_broadcast_bytes:
        joined = probes.join(F.broadcast(automata), "shard")
    else:
        salted_automata = automata.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        joined = probes.join(salted_automata.hint("merge"), ["shard", "lane"])
    return joined.select("automaton", "visitors")


def _build_automaton(shard: pa.Table) -> pa.Table:
    """Build and pickle an automaton of a shard's passages in reading order, with keys and offsets."""
    keys = zip(*(shard[name].to_pylist() for name in _READING_ORDER))
    passages = dict(sorted(zip(keys, shard["words"].to_pylist())))
    reference, offsets, vocabulary = [], [0], {}
    for words in passages.values():
        reference += [vocabulary.setdefault(word, word) for word in words.split()]
        # The None sentinel equals no word, so matches cannot cross passage boundaries.
        reference.append(None)
        offsets.append(len(reference))
    pickled = pickle.dumps((SuffixAutomaton(reference), list(passages), offsets))
    return shard.select(["shard", "visits"])[:1].append_column(
        "automaton", pa.array([pickled])
    )


def _find_maximal_matches(
    batch: pa.RecordBatch, min_words: int, passage_words: int
) -> dict:
    """Find maximal matches of at least ``min_words`` between probes and earlier reference text."""
    matches = []
    for pickled, probes in zip(batch["automaton"], batch["visitors"]):
        automaton, keys, offsets = pickle.loads(pickled.as_py())
        for probe in probes.as_py():
            doc, part, variant, words = probe.values()
            index = bisect_left(keys, (doc, part, variant))
            is_in_shard = keys[index : index + 1] == [(doc, part, variant)]
            limits = count(offsets[index]) if is_in_shard else repeat(offsets[index])
            lengths = np.array(automaton.matching_statistics(words.split(), limits))
            is_maximal = (lengths >= min_words) & (np.append(lengths[1:], 0) <= lengths)
            for end_index in np.flatnonzero(is_maximal):
                stop = part * passage_words + end_index + 1
                matches.append((doc, variant, stop - lengths[end_index], stop))
    columns = np.array(matches, np.int64).reshape(-1, 4).T
    return dict(zip([*DOCUMENT_KEY, "start", "stop"], columns))
