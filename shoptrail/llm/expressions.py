"""Column expressions for text, words and word spans."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName

# Word separators, as the body of a regex character class. Characters are listed individually: Java
# uses a lookup table for those but checks ranges sequentially, which is several times slower.
WHITE_SPACE = r"\x20\x09\x0A\x0B\x0C\x0D"
# Separators that also split on punctuation: every non-alphanumeric ASCII character.
NOT_ALPHANUMERIC = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a named column's expression into a lambda, where it is re-evaluated for
    every element. Binding the value to a lambda variable prevents this.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Make text decodable in Python: null becomes empty, and malformed bytes become U+FFFD."""
    return F.make_valid_utf8(or_empty(text))


def to_utf8_bytes(text: ColumnOrName) -> Column:
    return or_empty(text).cast("binary")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z only, which preserves offsets and is independent of the Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: ColumnOrName, separators: str = WHITE_SPACE) -> Column:
    return F.regexp_extract_all(or_empty(text), F.lit(f"[^{separators}]+"), 0)


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def span(start: Column, stop: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, stop)``."""
    return F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def or_empty_spans(spans: ColumnOrName) -> Column:
    return F.coalesce(spans, F.array().cast("array<struct<start: int, stop: int>>"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and stops are sorted independently; a start greater than the previous stop marks a gap.
    """

    def merge_endpoints(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        stops = endpoints["stops"]
        merged_starts = F.filter(
            starts, lambda pos, i: (i == 0) | (pos > F.get(stops, i - 1))
        )
        merged_stops = F.filter(
            stops, lambda pos, i: pos < F.coalesce(F.get(starts, i + 1), pos + 1)
        )
        return F.zip_with(merged_starts, merged_stops, span)

    starts = F.sort_array(spans["start"])
    stops = F.sort_array(spans["stop"])
    return let(F.struct(starts.alias("starts"), stops.alias("stops")), merge_endpoints)


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return array_sum(F.transform(spans, lambda s: s["stop"] - s["start"]))


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the array elements covered by ``spans``, which must already be merged."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.size(items))
    retained_slices = F.zip_with(
        starts, stops, lambda start, stop: F.slice(items, start + 1, stop - start)
    )
    return F.flatten(retained_slices)


def remove_word_spans(
    text: Column, spans: Column, separators: str = WHITE_SPACE
) -> Column:
    """Remove the words covered by already merged ``spans``, along with their trailing separators."""
    prefix = F.regexp_extract(text, f"^[{separators}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    remaining_text = let(
        words, lambda bound: F.array_join(remove_spans(bound, spans), "")
    )
    return F.when(F.size(spans) > 0, F.concat(prefix, remaining_text)).otherwise(text)
