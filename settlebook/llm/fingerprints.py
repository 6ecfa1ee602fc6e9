"""Paragraph-level document fingerprints based on invertible Bloom lookup tables (IBLTs).

Each paragraph's digest is inserted into three cells. Subtracting two sketches cancels the
paragraphs common to both versions, and peeling pure cells (those with a single digest) recovers the
rest. See Eppstein et al., "What's the Difference? Efficient Set Reconciliation without Prior
Context" (2011).

All operations are built-in column expressions, so they need no shuffle and process each row
independently, including duplicate rows. A paragraph is a trimmed, non-blank line; paragraph order
and duplicates are ignored. A line longer than 512 characters may be a whole text with its line
breaks stripped, so each of its sentences is treated as a paragraph. Null text is treated as empty.
Only non-empty cells are stored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    inline,
    lit,
    pmod,
    raise_error,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    split_part,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from settlebook.functions import ColumnOrName, as_column

_MAX_PARAGRAPH_LENGTH = 512
_SENTENCE_BOUNDARY = r"(?<=[.!?]) |(?<=[。！？])"
_NUM_TABLES = 3
# Three tables of this many cells can decode up to about 30 differences.
_WIDTH = 16
_FALLBACK_WIDTHS = [_WIDTH * 8**step for step in range(1, 10)]
_PEELING_PASSES = 12
_CELL_SCHEMA = "struct<place: long, count: long, digests: long, checks: long>"


def sketch(text: ColumnOrName) -> Column:
    """Build a text's IBLT `cells`, plus the paragraph `digests` needed to build wider tables."""
    lines = transform(split(coalesce(text, lit("")), "\n"), _trim_line)
    paragraphs = F.filter(
        flatten(transform(lines, _split_long_line)), lambda line: line != ""
    )
    digests = array_distinct(transform(paragraphs, lambda line: xxhash64(line)))

    def build_sketch(hashes: Column) -> Column:
        return struct(
            _cells(hashes, lit(_WIDTH)).alias("cells"), hashes.alias("digests")
        )

    return _bind(digests, build_sketch)


def fingerprint(sketch_col: ColumnOrName) -> Column:
    """Serialise a sketch's cells to a string of bounded length, regardless of document size."""

    def serialise(cell: Column) -> Column:
        return concat_ws(
            ":", *map(F.hex, (cell.place, cell["count"], cell.digests, cell.checks))
        )

    return concat_ws(
        " ", lit(str(_WIDTH)), transform(as_column(sketch_col).cells, serialise)
    )


def reconcile(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Diff two stored fingerprints, returning `removed` and `added` digests and `is_whole`."""

    def parse_cell(text: Column) -> Column:
        fields = [
            conv(split_part(text, lit(":"), lit(n)), 16, -10) for n in (1, 2, 3, 4)
        ]
        return struct(*fields).cast(_CELL_SCHEMA)

    def parse_fingerprint(text: ColumnOrName) -> Column:
        return transform(
            F.filter(split(text, " "), lambda _, index: index > 0), parse_cell
        )

    return _peel(_subtract(parse_fingerprint(old), parse_fingerprint(new)), lit(_WIDTH))


def compare(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Diff two sketches, returning the `removed` and `added` digests and a `likeness` score.

    If decoding fails, it is retried with progressively wider tables. `likeness` is the Jaccard
    similarity of the two paragraph sets, or 1 if both are empty.
    """
    old, new = as_column(old), as_column(new)

    def retry(diff: Column, width: Column) -> Column:
        resized_cells = _subtract(
            _cells(old.digests, width), _cells(new.digests, width)
        )
        return when(diff.is_whole, diff).otherwise(_peel(resized_cells, width))

    def finalise(diff: Column) -> Column:
        old_count = size(old.digests)
        similarity = try_divide(
            old_count - size(diff.removed), old_count + size(diff.added)
        )
        result = struct(
            sort_array(diff.removed).alias("removed"),
            sort_array(diff.added).alias("added"),
            coalesce(similarity, lit(1.0)).alias("likeness"),
        )
        return when(diff.is_whole, result).otherwise(raise_error("peeling is stuck"))

    initial_diff = _peel(_subtract(old.cells, new.cells), lit(_WIDTH))
    return aggregate(lit(_FALLBACK_WIDTHS), initial_diff, retry, finalise)


def compare_versions(versions: DataFrame, old: str, new: str) -> DataFrame:
    """Return each row's `doc_id`, both text fingerprints, `removed`, `added` and `likeness`."""
    sketches = versions.select(
        "doc_id", sketch(old).alias("old"), sketch(new).alias("new")
    )
    fingerprint_cols = [
        fingerprint(name).alias(f"{name}_fingerprint") for name in ("old", "new")
    ]
    return sketches.select(
        "doc_id", *fingerprint_cols, inline(array(compare("old", "new")))
    )


def _cells(digests: Column, width: Column) -> Column:
    return _merge_cells(_cell_entries(digests, 1, width))


def _subtract(old: Column, new: Column) -> Column:
    negated = transform(new, lambda cell: cell.withField("count", -cell["count"]))
    return _merge_cells(concat(old, negated))


def _peel(cells: Column, width: Column) -> Column:
    """Decode an IBLT by peeling pure cells until none remain or the pass limit is reached."""

    def build_state(
        remaining: Column, removed: Column, added: Column, is_stuck: Column
    ) -> Column:
        fields = {
            "cells": remaining,
            "removed": removed,
            "added": added,
            "is_stuck": is_stuck,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def decode(table: Column, count: int) -> Column:
        pure = F.filter(
            table, lambda c: (c["count"] == count) & (c.checks == _checksum(c.digests))
        )
        return array_distinct(pure.digests)

    def peel_once(acc: Column, _: Column) -> Column:
        def remove_decoded(diff: Column) -> Column:
            inverse = _cell_entries(diff.removed, -1, width), _cell_entries(
                diff.added, 1, width
            )
            return build_state(
                _merge_cells(concat(acc.cells, *inverse)),
                concat(acc.removed, diff.removed),
                concat(acc.added, diff.added),
                size(diff.removed) + size(diff.added) == 0,
            )

        diff = struct(
            decode(acc.cells, 1).alias("removed"), decode(acc.cells, -1).alias("added")
        )
        is_done = acc.is_stuck | (size(acc.cells) == 0)
        return when(is_done, acc).otherwise(_bind(diff, remove_decoded))

    def finalise(acc: Column) -> Column:
        return acc.withField("is_whole", size(acc.cells) == 0).dropFields(
            "cells", "is_stuck"
        )

    empty_array = array().cast("array<long>")
    initial = build_state(cells, empty_array, empty_array, lit(False))
    return aggregate(
        array_repeat(lit(0), _PEELING_PASSES), initial, peel_once, finalise
    )


def _cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build one cell entry for each digest in each hash table."""

    def build_entry(digest: Column, table: int) -> Column:
        cell_index = table * width + pmod(xxhash64(digest, lit(table)), width)
        return _cell(cell_index, lit(count).cast("long"), digest, _checksum(digest))

    def build_entries(digest: Column) -> Column:
        return array(*(build_entry(digest, table) for table in range(_NUM_TABLES)))

    return flatten(transform(digests, build_entries))


def _merge_cells(entries: Column) -> Column:
    """Sort entries, merge those with the same `place`, and drop cells that cancel out."""
    empty_cell = _cell(*[lit(0).cast("long")] * 4)

    def add(acc: Column, entry: Column) -> Column:
        xor_sums = acc.digests.bitwiseXOR(entry.digests), acc.checks.bitwiseXOR(
            entry.checks
        )
        return _cell(entry.place, acc["count"] + entry["count"], *xor_sums)

    def merge_sorted(ordered: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~get(ordered, index - 1).place.eqNullSafe(get(ordered, index).place)

        def merge_runs(bounds: Column) -> Column:
            def merge_run(start: Column, run_index: Column) -> Column:
                length = coalesce(get(bounds, run_index + 1), start) - start
                return aggregate(F.slice(ordered, start + 1, length), empty_cell, add)

            return transform(bounds, merge_run)

        return _bind(F.filter(sequence(lit(0), size(ordered)), is_boundary), merge_runs)

    merged = _bind(sort_array(entries), merge_sorted)
    return F.filter(merged, lambda cell: (cell["count"] != 0) | (cell.digests != 0))


def _cell(index: Column, count: Column, digests: Column, checks: Column) -> Column:
    return struct(
        index.alias("place"),
        count.alias("count"),
        digests.alias("digests"),
        checks.alias("checks"),
    )


def _checksum(digest: Column) -> Column:
    """Compute a secondary hash that distinguishes a single digest from the XOR of several."""
    return shiftrightunsigned(xxhash64(digest), 16)


def _split_long_line(line: Column) -> Column:
    sentences = transform(split(line, _SENTENCE_BOUNDARY), _trim_line)
    return when(F.length(line) > _MAX_PARAGRAPH_LENGTH, sentences).otherwise(
        array(line)
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once; Spark would recompute it inside a lambda."""
    return transform(array(value), func)[0]
