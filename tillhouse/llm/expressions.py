"""Column expressions over the words, lines and spans of one text.

A *span* is a struct of `start` and `end`, counted from zero, with the end left out.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    get,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

SPANS = "array<struct<start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once.

    An expression that is mentioned inside a lambda is otherwise computed for every element.
    """
    return transform(array(value), body)[0]


def indexes(count: Column) -> Column:
    """The integers from zero up to, but without, `count`."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def split_words(text: Column, separator: str) -> Column:
    """The non-empty pieces between runs of a class of characters. Null has none."""
    return array_remove(split(or_empty(text), f"{separator}+"), "")


def or_empty(text: Column | str) -> Column:
    """The text, or the empty string for null."""
    return coalesce(text, lit(""))


def or_empty_array(items: Column | str) -> Column:
    """The array, or an empty one for null."""
    return coalesce(items, array())


def span(start: Column, end: Column) -> Column:
    """The span with these ends."""
    return struct(start.alias("start"), end.alias("end"))


def merged(spans: Column) -> Column:
    """The maximal runs that `spans` cover, in order. Spans that touch form one run.

    With starts and ends sorted apart, a run ends wherever the next start lies beyond an end.
    """

    def runs(edges: Column) -> Column:
        starts, ends = edges["start"], edges["end"]
        return zip_with(
            F.filter(starts, lambda start, n: (n == 0) | (start > get(ends, n - 1))),
            F.filter(
                ends, lambda end, n: (n == size(ends) - 1) | (end < get(starts, n + 1))
            ),
            span,
        )

    return let(span(sort_array(spans["start"]), sort_array(spans["end"])), runs)


def gaps(runs: Column, length: Column) -> Column:
    """The spans before, between and after ordered `runs` in something of the given length."""
    return transform(
        indexes(size(runs) + 1),
        lambda n: span(
            coalesce(get(runs, n - 1)["end"], lit(0)),
            coalesce(get(runs, n)["start"], length),
        ),
    )


def width(part: Column) -> Column:
    """The length of a span."""
    return part["end"] - part["start"]


def total_span_length(runs: Column) -> Column:
    """The summed length of spans."""
    return aggregate(runs, lit(0).cast("bigint"), lambda total, run: total + width(run))


def elements(items: Column, part: Column) -> Column:
    """The elements of an array that a span covers."""
    return F.slice(items, part["start"] + 1, width(part))


def remove_byte_spans(text: Column, runs: Column) -> Column:
    """The UTF-8 bytes of `text` outside the ordered `runs`."""

    def rest(data: Column) -> Column:
        # Only strings can be joined, and the casts there and back leave every byte as it is.
        pieces = transform(
            gaps(runs, F.length(data)),
            lambda gap: substring(data, gap["start"] + 1, width(gap)).cast("string"),
        )
        return array_join(pieces, "").cast("binary")

    return let(or_empty(text).cast("binary"), rest)
