"""Quality rules on lines that a host repeats across documents, with built-in functions alone."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, or_zero
from shoptrail.llm.expressions import (
    WHITE_SPACE,
    total_span_length,
    let,
    merge_spans,
    or_empty,
    or_empty_spans,
    span,
    remove_spans,
    split_words,
)
from shoptrail.llm.frames import (
    PASSTHROUGH_COLUMN,
    DOCUMENT_KEY,
    StagingArea,
    pack_passthrough,
    document_key_columns,
    keep,
    unpack_passthrough,
)
from shoptrail.operators.joins import salted_join

_PAGE_KEY = [*DOCUMENT_KEY, "host"]
_LINE_KEY = ["host", "line"]
# The signs that are typical of markup and spam.
_SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class BoilerplateThresholds:
    """When a line is boilerplate, and when its loss depletes a document.

    A line goes if more than ``max_documents`` of a host's documents have it. On a small host it
    also goes if more than ``max_percent`` of them have it, provided these are at least
    ``min_documents``. A document is depleted if it keeps fewer than ``min_words`` words or under
    ``min_kept_percent``.
    """

    max_documents: int = 10
    max_percent: int = 30
    min_documents: int = 4
    min_words: int = 20
    min_kept_percent: int = 25


def remove_frequent_lines(
    documents: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """The documents without boilerplate, plus ``n_lines_removed, n_words_removed, depleted``.

    Lines end at a line feed and are compared by a 64-bit hash of their lower-cased letters, so that
    dates, counters and spacing don't hide a repeat. Lines without a letter always stay.

    Null hosts form one host. A null text stays null and, like an empty one, is depleted. Rows equal
    in id, host and text count as one document; different texts under one id count as two.
    """
    rows = pack_passthrough(documents, "doc_id", "text")
    rows = rows.select(
        "*",
        *document_key_columns(),
        F.xxhash64(F.col(PASSTHROUGH_COLUMN)[host]).alias("host"),
    )
    with StagingArea(documents.sparkSession) as steps:
        losses = keep(_find_boilerplate_spans(rows, limits, steps), "frequent-lines")

    gone = or_empty_spans("gone")
    lost = or_zero("lost")
    rest = let(
        F.split("text", "\n"),
        lambda lines: F.array_join(remove_spans(lines, gone), "\n"),
    )
    left = F.col("size") - lost
    return unpack_passthrough(
        rows.withColumn("size", F.size(split_words("text")).cast("long")).join(
            losses, _PAGE_KEY, "left"
        ),
        documents,
        text=F.when(lost > 0, rest).otherwise(F.col("text")),
        n_lines_removed=total_span_length(gone),
        n_words_removed=lost,
        depleted=(left < limits.min_words)
        | (100 * left < limits.min_kept_percent * F.col("size")),
    )


def _find_boilerplate_spans(
    rows: DataFrame, limits: BoilerplateThresholds, steps: StagingArea
) -> DataFrame:
    """For each document with boilerplate, the spans of lines ``gone`` and the words ``lost``."""
    split = F.posexplode(F.split(or_empty("text"), "\n")).alias("number", "raw")
    letters = F.regexp_replace(F.lower("raw"), r"[^\p{L}\p{M}]+", "")
    lines = rows.select(*_PAGE_KEY, split).select(
        *_PAGE_KEY,
        "number",
        F.xxhash64(letters).alias("line"),
        F.size(split_words("raw")).alias("size"),
    )
    lines = steps.stage(lines, "lines")
    pages = F.count_distinct(*DOCUMENT_KEY)
    hosts = (
        lines.filter(F.col("number") == 0)
        .groupBy("host")
        .agg(pages.alias("host_pages"))
    )
    # On a larger host, no line can pass the limit on the share without passing the other too.
    small = hosts.filter(
        limits.max_percent * F.col("host_pages") < 100 * limits.max_documents
    )

    lines = lines.filter(F.col("line") != F.xxhash64(F.lit("")))
    counts = lines.groupBy(*_LINE_KEY).agg(pages.alias("pages"))
    too_many = F.col("pages") > limits.max_documents
    repeated = counts.filter(too_many | (F.col("pages") >= limits.min_documents))
    frequent = salted_join(
        steps.stage(repeated, "repeated"), small, ["host"], "left"
    ).filter(
        too_many | (100 * F.col("pages") > limits.max_percent * F.col("host_pages"))
    )
    frequent = steps.stage(frequent.select(*_LINE_KEY, "pages"), "frequent")
    return (
        salted_join(lines, frequent, _LINE_KEY, "left_semi", left_rows="pages")
        .distinct()
        .groupBy(*_PAGE_KEY)
        .agg(
            F.collect_list(span(F.col("number"), F.col("number") + 1)).alias("gone"),
            F.sum("size").alias("lost"),
        )
        .withColumn("gone", merge_spans(F.col("gone")))
    )


def text_metrics(text: ColumnOrName) -> Column:
    """A struct of what a text shows on its own; all 0 for a null one.

    ``n_words`` are separated by ASCII white space and hold ``word_chars`` code points.
    ``n_symbols`` counts markup signs, ``n_dup_lines`` the lines with a word that equal an earlier
    one, and ``n_repeat_words`` the words in any run of three that occurs more than once.
    """
    lines = F.filter(
        F.split(or_empty(text), "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )

    def measures(words: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(or_empty(text), F.lit(_SYMBOLS)),
            "n_dup_lines": let(
                lines, lambda own: F.size(own) - F.size(F.array_distinct(own))
            ),
            "n_repeat_words": _repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    return let(split_words(text), measures)


def _repeated_words(words: Column) -> Column:
    """Sorting the runs by their 64-bit hashes puts equal ones side by side."""

    def run(word: Column, start: Column) -> Column:
        hashed = F.xxhash64(word, words[start + 1], words[start + 2])
        return F.struct(hashed.alias("hash"), start.alias("start"))

    def repeats(runs: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            before = F.get(runs, place - 1)
            after = F.get(runs, place + 1)
            return (one["hash"] == before["hash"]) | (one["hash"] == after["hash"])

        return F.transform(
            F.filter(runs, has_twin)["start"], lambda start: span(start, start + 3)
        )

    openers = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return total_span_length(
        let(let(F.sort_array(F.transform(openers, run)), repeats), merge_spans)
    )
