"""Document fingerprints as invertible Bloom lookup tables of paragraphs (Eppstein, Goodrich, Uyeda and Varghese, 2011).

Each paragraph digest is inserted into one cell in each of three subtables. Subtracting the tables of two versions
cancels their common paragraphs. The difference is decoded by peeling: a pure cell holds exactly one digest, and
removing that digest from its other cells can make those pure too. Everything runs as per-row column expressions, so no
shuffle is needed.

A paragraph is a line with surrounding whitespace trimmed. Once it reaches 400 characters, it ends at the next sentence
terminator, which keeps edits local in a text without line breaks. Blank lines, order and duplicates are ignored, and a
null text is treated as empty.

Tables are sparse arrays of non-zero cells, so their cost scales with the number of paragraphs rather than the width.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lendfeed.llm.columns import let, null_to_empty

NUM_SUBTABLES = 3
INITIAL_WIDTH = 16
GROWTH_FACTOR = 4
MAX_WIDTH = 1 << 40
PEELING_PASSES = 24
LONG_PARAGRAPH_LENGTH = 400
SENTENCE_TERMINATORS = ".!?。！？"


def split_paragraphs(text: Column | str) -> Column:
    pattern = rf"[^\n]{{1,{LONG_PARAGRAPH_LENGTH}}}+[^\n{SENTENCE_TERMINATORS}]*[{SENTENCE_TERMINATORS}]*"
    untrimmed = regexp_extract_all(null_to_empty(text), lit(pattern), 0)
    return array_remove(
        transform(untrimmed, lambda paragraph: btrim(paragraph, lit(" \t\r"))), ""
    )


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct ``xxhash64`` values of a text's paragraphs."""
    return array_distinct(
        transform(split_paragraphs(text), lambda paragraph: xxhash64(paragraph))
    )


def fingerprint(digests: Column, width: int = INITIAL_WIDTH) -> Column:
    """Serialize the digests' table to a string of at most ``3 * width`` cells, regardless of document length."""

    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ",",
            cell["cell"],
            cell["count"],
            F.hex(cell["digests"]),
            F.hex(cell["checks"]),
        )

    return lower(
        concat_ws(
            ";", lit(str(width)), transform(_table(digests, lit(width)), serialize_cell)
        )
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints without the original texts. Returns the same struct as ``compare``.

    If the widths differ or are too small for the difference, ``decoded`` is false and the other fields are null. A
    table can usually decode up to ``2 * width`` differing paragraphs.
    """

    def parse_width(serialized: Column) -> Column:
        return substring_index(serialized, ";", 1).cast("long")

    def parse_cell(fields: Column) -> Column:
        digests, checksums = (conv(fields[i], 16, -10).cast("long") for i in (2, 3))
        return _cell_struct(
            fields[0].cast("long"), fields[1].cast("int"), digests, checksums
        )

    def parse_table(serialized: Column) -> Column:
        cells = F.filter(split(serialized, ";"), lambda _, i: i > 0)
        return transform(cells, lambda cell: let(split(cell, ","), parse_cell))

    return when(
        parse_width(old) == parse_width(new),
        _sketch_difference(parse_table(old), parse_table(new), parse_width(old)),
    ).otherwise(_undecoded_result())


def compare(
    old_digests: Column, new_digests: Column, width: int = INITIAL_WIDTH
) -> Column:
    """Diff two document versions, quadrupling the table width until the difference decodes.

    Returns a struct of ``decoded``, the ``width`` that succeeded, the sorted ``removed`` and ``added`` digests, and
    ``likeness``: the Jaccard similarity of the two paragraph sets, or 1 if both are empty.
    """
    widths = [width]
    while widths[-1] < MAX_WIDTH:
        widths.append(widths[-1] * GROWTH_FACTOR)

    def decode_with_retries(versions: Column) -> Column:
        def try_decode(result: Column, width: Column) -> Column:
            next_result = _sketch_difference(
                _table(versions[0], width), _table(versions[1], width), width
            )
            return when(result["decoded"], result).otherwise(next_result)

        return aggregate(array(*map(lit, widths)), _undecoded_result(), try_decode)

    return let(array(old_digests, new_digests), decode_with_retries)


def _cell_struct(
    index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return struct(
        index.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _cell_updates(digests: Column, sign: int, width: Column) -> Column:
    """Return the cell updates that insert (``sign`` 1) or delete (-1) digests. Each width uses its own hash functions."""
    width = width.cast("long")

    def hash_to_cells(digest: Column) -> Column:
        indices = [
            i * width + pmod(xxhash64(digest, width + i), width)
            for i in range(NUM_SUBTABLES)
        ]
        return array(
            *[
                _cell_struct(index, lit(sign), digest, xxhash64(digest))
                for index in indices
            ]
        )

    return flatten(transform(digests, hash_to_cells))


def _table(digests: Column, width: Column) -> Column:
    return _sum_by_cell(_cell_updates(digests, 1, width))


def _sum_by_cell(entries: Column) -> Column:
    """Sort entries and aggregate them by cell, summing counts and XORing digests and checksums."""

    def merge_cells(a: Column, b: Column) -> Column:
        digests, checksums = (
            a[field].bitwiseXOR(b[field]) for field in ("digests", "checks")
        )
        return _cell_struct(a["cell"], a["count"] + b["count"], digests, checksums)

    def reduce_runs(ordered: Column) -> Column:
        def reduce_run(start: Column, stop: Column) -> Column:
            rest = F.slice(
                ordered, start + 2, coalesce(stop, size(ordered)) - start - 1
            )
            return aggregate(rest, ordered[start], merge_cells)

        indices = transform(ordered, lambda _, i: i)
        starts = F.filter(
            indices,
            lambda i: ~get(ordered, i - 1)["cell"].eqNullSafe(ordered[i]["cell"]),
        )
        return let(
            starts,
            lambda bounds: transform(
                bounds, lambda start, i: reduce_run(start, get(bounds, i + 1))
            ),
        )

    return F.filter(
        let(sort_array(entries), reduce_runs),
        lambda cell: (cell["count"] != 0) | (cell["checks"] != 0),
    )


def _peel(entries: Column, width: Column) -> Column:
    """Aggregate entries and peel digests from pure cells until none are found or the pass limit is reached. The
    result's ``left`` field holds the remaining entries."""

    def build_state(
        remaining: Column, removed: Column, added: Column, is_done: Column
    ) -> Column:
        return struct(
            remaining.alias("left"),
            removed.alias("removed"),
            added.alias("added"),
            is_done.alias("ended"),
        )

    def find_pure_digests(cells: Column, sign: int) -> Column:
        pure = F.filter(
            cells,
            lambda cell: (cell["count"] == sign)
            & (cell["checks"] == xxhash64(cell["digests"])),
        )
        return array_distinct(pure["digests"])

    def run_pass(state: Column, _: Column) -> Column:
        def remove_digests(cells: Column, recovered: Column) -> Column:
            remaining = concat(
                cells,
                _cell_updates(recovered[0], -1, width),
                _cell_updates(recovered[1], 1, width),
            )
            removed = concat(state["removed"], recovered[0])
            added = concat(state["added"], recovered[1])
            return build_state(remaining, removed, added, size(flatten(recovered)) == 0)

        def peel_cells(cells: Column) -> Column:
            return let(
                array(find_pure_digests(cells, 1), find_pure_digests(cells, -1)),
                partial(remove_digests, cells),
            )

        return when(state["ended"], state).otherwise(
            let(_sum_by_cell(state["left"]), peel_cells)
        )

    empty = array().cast("array<long>")
    return aggregate(
        sequence(lit(1), lit(PEELING_PASSES)),
        build_state(entries, empty, empty, lit(False)),
        run_pass,
    )


def _sketch_difference(old: Column, new: Column, width: Column) -> Column:
    negated = transform(
        new,
        lambda cell: _cell_struct(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )

    def subtract_from(old: Column) -> Column:
        def build_result(peeled: Column) -> Column:
            old_count = (
                aggregate(old["count"], lit(0), lambda total, count: total + count)
                / NUM_SUBTABLES
            )
            similarity = try_divide(
                old_count - size(peeled["removed"]), old_count + size(peeled["added"])
            )
            removed = sort_array(peeled["removed"])
            added = sort_array(peeled["added"])
            decoded = _result_struct(
                True, width, removed, added, coalesce(similarity, lit(1.0))
            )
            return when(size(peeled["left"]) == 0, decoded).otherwise(
                _undecoded_result()
            )

        return let(_peel(concat(old, negated), width), build_result)

    return let(old, subtract_from)


def _result_struct(
    decoded: bool, width: Column, removed: Column, added: Column, similarity: Column
) -> Column:
    return struct(
        lit(decoded).alias("decoded"),
        width.cast("long").alias("width"),
        removed.cast("array<long>").alias("removed"),
        added.cast("array<long>").alias("added"),
        similarity.cast("double").alias("likeness"),
    )


def _undecoded_result() -> Column:
    return _result_struct(False, *[lit(None)] * 4)
