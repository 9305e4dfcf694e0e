"""Detect and remove benchmark text in training documents using only built-in Spark functions.

Hashed benchmark windows are broadcast, and every document window is looked up during the scan.
Hash matches are verified against the actual words, and only the matches are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import or_zero
from shoptrail.llm.expressions import (
    NOT_ALPHANUMERIC,
    ascii_lower,
    total_span_length,
    remove_word_spans,
    let,
    merge_spans,
    or_empty_spans,
    span,
    split_words,
)
from shoptrail.llm.frames import (
    DOCUMENT_KEY,
    MAX_BROADCAST_BYTES,
    pack_passthrough,
    document_key_columns,
    keep,
    unpack_passthrough,
)

# Estimated broadcast overhead per row and per word, in addition to the text bytes.
_ROW_BYTES, _WORD_BYTES = 96, 16


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for detecting benchmark contamination.

    Text is split into words on non-alphanumeric ASCII characters, with A-Z lowercased. Each
    benchmark item yields sliding windows of ``window_words`` words; a shorter item yields one
    window, and an item with no words yields none. A document word is a hit if a matching window
    covers it. A document is contaminated if it has hits and they make up at least
    ``min_hit_percent`` of its words. If the windows exceed ``max_broadcast_bytes``, a shuffle join
    is used instead, with the same result.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``n_hit``, ``item_ids`` and ``contaminated`` columns.

    The benchmark must have ``item_id`` and ``text`` columns. Spans use zero-based word positions.
    Matched item ids are deduplicated and sorted as strings; an item with a null id still produces
    hits but is not listed. Null text has no words. Each row is evaluated on its own text,
    regardless of its id.
    """
    marked_df = _with_contamination_columns(documents, benchmark, rule)
    result_columns = ("n_words", "hit_spans", "n_hit", "item_ids", "contaminated")
    return unpack_passthrough(
        marked_df, documents, **{name: F.col(name) for name in result_columns}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop documents that ``mark_contamination`` flags as contaminated; keep the rest unchanged."""
    return unpack_passthrough(
        _with_contamination_columns(documents, benchmark, rule).filter(
            ~F.col("contaminated")
        ),
        documents,
    )


def remove_benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return all documents, removing the words matched by ``mark_contamination`` from ``text``."""
    cleaned_text = remove_word_spans(
        F.col("text"), F.col("hit_spans"), NOT_ALPHANUMERIC
    )
    return unpack_passthrough(
        _with_contamination_columns(documents, benchmark, rule),
        documents,
        text=cleaned_text,
    )


def _with_contamination_columns(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    keyed_df = pack_passthrough(documents, "doc_id", "text").select(
        "*", *document_key_columns()
    )
    hits_df = keep(_find_hits(keyed_df, benchmark, rule), "benchmark-hits")
    return (
        keyed_df.withColumn(
            "n_words", F.size(split_words("text", NOT_ALPHANUMERIC)).cast("long")
        )
        .join(hits_df, DOCUMENT_KEY, "left")
        .withColumns(
            {
                "hit_spans": or_empty_spans("hit_spans"),
                "n_hit": or_zero("n_hit"),
                "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
                "contaminated": F.coalesce("contaminated", F.lit(False)),
            }
        )
    )


def _normalized_words() -> Column:
    return split_words(ascii_lower("text"), NOT_ALPHANUMERIC)


def _word_hashes(words_col: str) -> Column:
    return F.transform(words_col, lambda word: F.xxhash64(word))


def _benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct (``item``, ``window``) pairs with each window's ``hash``."""

    def build_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.slice(words, start, width))

    window = F.explode(let(_normalized_words(), build_windows)).alias("window")
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item"), window)
        .filter(F.size("window") > 0)
        .distinct()
        .withColumn("hash", F.xxhash64(_word_hashes("window")))
    )


def _find_hits(
    keyed_df: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Compute contamination results for each document with at least one window hash match."""
    windows_df = keep(
        _benchmark_windows(benchmark, rule.window_words), "benchmark-windows"
    )
    text_bytes = F.octet_length(F.concat_ws("", "item", "window"))
    row_bytes = _ROW_BYTES + _WORD_BYTES * F.size("window") + text_bytes
    widths, total_bytes = windows_df.agg(
        F.collect_set(F.size("window")), or_zero(F.sum(row_bytes))
    ).first()
    if total_bytes <= rule.max_broadcast_bytes:
        windows_df = F.broadcast(windows_df)

    def slice_window(array_col: str) -> Column:
        return F.slice(array_col, F.col("start") + 1, F.col("width"))

    # A non-outer explode would make Spark add an empty-array filter, splitting each text again.
    doc_windows_df = (
        keyed_df.select(*DOCUMENT_KEY, _normalized_words().alias("words"))
        .withColumns(
            {"hashes": _word_hashes("words"), "size": F.size("words").cast("long")}
        )
        .select("*", F.explode(F.lit(widths).cast("array<int>")).alias("width"))
        .select("*", F.posexplode_outer("hashes").alias("start", "first_hash"))
        .select(
            *DOCUMENT_KEY,
            "size",
            "start",
            F.xxhash64(slice_window("hashes")).alias("hash"),
            slice_window("words").alias("seen"),
        )
    )
    # As a filter, this would be pushed into the join key and computed for every window.
    is_exact_match = F.col("seen") == F.col("window")
    hit_span = span(F.col("start"), F.col("start") + F.size("window"))
    meets_threshold = 100 * F.col("n_hit") >= rule.min_hit_percent * F.col("size")
    return (
        doc_windows_df.join(windows_df, "hash")
        .groupBy(*DOCUMENT_KEY, "size")
        .agg(
            F.collect_set(F.when(is_exact_match, hit_span)).alias("hit_spans"),
            F.sort_array(F.collect_set(F.when(is_exact_match, F.col("item")))).alias(
                "item_ids"
            ),
        )
        .withColumn("hit_spans", merge_spans(F.col("hit_spans")))
        .withColumn("n_hit", total_span_length(F.col("hit_spans")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)
        .drop("size")
    )
