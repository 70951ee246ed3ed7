"""Find sheets contained in an earlier sheet: an exact set-containment join with prefix filtering (Chaudhuri et al., 2006)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from lendfeed.operators.joins import join_lookup
from lendfeed.sources.scratch import materialize, materialize_in_small_splits

# Lines and bundles are keyed by 128-bit fingerprints, each split into two primitive columns for fast sorts and joins.
_LINE = ["line_high", "line_low"]
_BUNDLE = ["bundle_high", "bundle_low"]

# Each extra prefix line raises a candidate's required overlap by one. Lines that occur in far more sheets are skipped.
_FURTHER_LINES = 2
_FURTHER_HOLDERS_FACTOR = 4


def contained_sheets(
    rows: DataFrame, cells: Sequence[str], min_percent: int
) -> DataFrame:
    """Return all sheet pairs where the earlier sheet contains at least ``min_percent`` of the later sheet's lines.

    A sheet's lines are the distinct values of the ``cells`` columns for its sheet_id. Returns sheet_id,
    earlier_sheet_id, line_count and shared_lines.

    A footer shared by every sheet would produce all possible pairs. To avoid this, candidates are generated only from
    each sheet's prefix: its rarest lines, a few more than a match is allowed to miss. Only candidates with enough
    prefix overlap are verified in full.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    sheet_bundles = materialize_in_small_splits(
        _group_lines_by_sheet_set(_distinct_lines(rows, cells))
    )
    limits = _probe_limits(sheet_bundles, min_percent)
    suspects = materialize(
        join_lookup(sheet_bundles.filter("seen_before"), limits, ["sheet_id"], "inner")
    )
    earlier = sheet_bundles.select(*_BUNDLE, col("sheet_id").alias("earlier_sheet_id"))
    candidates = _candidate_pairs(suspects, earlier)
    return (
        join_lookup(suspects, candidates, ["sheet_id"], "inner")
        .join(earlier, [*_BUNDLE, "earlier_sheet_id"], "left_semi")
        .groupBy("sheet_id", "earlier_sheet_id", "line_count")
        .agg(F.sum("lines").alias("shared_lines"))
        .filter(col("shared_lines") * 100 >= col("line_count") * min_percent)
    )


def _candidate_pairs(suspects: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return the pairs where the earlier sheet contains enough of the later sheet's prefix to be a possible match."""
    return (
        join_lookup(
            suspects.filter(col("holders") <= col("max_holders")),
            earlier,
            _BUNDLE,
            "inner",
        )
        .filter(col("earlier_sheet_id") < col("sheet_id"))
        .groupBy("sheet_id", "earlier_sheet_id", "min_hits")
        .agg(F.sum("lines").alias("hits"))
        .filter(col("hits") >= col("min_hits"))
        .select("sheet_id", "earlier_sheet_id")
    )


def _distinct_lines(rows: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Build an inverted index from line fingerprint to sorted sheet ids. Fingerprints avoid shuffling long cells.

    Lines are deduplicated before the shuffle, so even a heavily repeated line has only one entry per sheet.
    """
    # xxhash64 skips nulls, so include a null indicator for each cell.
    hash_inputs = [*cells, *[isnull(cell) for cell in cells]]
    hash_cols = [
        xxhash64(lit(seed), *hash_inputs).alias(name) for seed, name in enumerate(_LINE)
    ]
    return (
        rows.select("sheet_id", *hash_cols)
        .groupBy(*_LINE)
        .agg(sort_array(collect_set("sheet_id")).alias("sheets"))
    )


def _group_lines_by_sheet_set(lines: DataFrame) -> DataFrame:
    """Bundle lines that occur in exactly the same set of sheets, and return one row per sheet and bundle.

    A bundle is keyed by a fingerprint of its sheet set. A sheet contains either all of a bundle or none of it, so
    bundles can replace lines in the join. The lines unique to a sheet collapse into one row, as do the lines of a
    sheet that was delivered many times.
    """
    hash_cols = {
        name: xxhash64(lit(seed), "sheets") for seed, name in enumerate(_BUNDLE)
    }
    return (
        lines.groupBy("sheets")
        .agg(count("*").alias("lines"))
        .withColumns(
            {**hash_cols, "holders": size("sheets"), "first_sheet": array_min("sheets")}
        )
        .withColumn("sheet_id", explode("sheets"))
        .withColumn("seen_before", col("first_sheet") < col("sheet_id"))
        .select("sheet_id", *_BUNDLE, "holders", "seen_before", "lines")
    )


def _probe_limits(sheet_bundles: DataFrame, min_percent: int) -> DataFrame:
    """Compute line_count and the prefix filter thresholds (max_holders, min_hits) for each sheet that could match.

    Lines not found in any earlier sheet rank as the rarest. A sheet is pruned if these alone exceed the allowed misses.
    """
    rarity = when(col("seen_before"), col("holders")).otherwise(0).alias("rarity")
    histogram = sheet_bundles.groupBy("sheet_id", rarity).agg(
        F.sum("lines").alias("lines")
    )
    sheet_window = Window.partitionBy("sheet_id")
    max_misses = expr(f"line_count * {100 - min_percent:d} div 100")
    prefix_cutoff = F.min(when(col("min_hits") > 0, col("rarity"))).over(sheet_window)
    return (
        histogram.withColumn("line_count", F.sum("lines").over(sheet_window))
        .withColumn(
            "min_hits", F.sum("lines").over(sheet_window.orderBy("rarity")) - max_misses
        )
        .withColumn("must_reach", prefix_cutoff)
        .filter(
            (col("must_reach") > 0)
            & (col("rarity") <= col("must_reach") * _FURTHER_HOLDERS_FACTOR)
        )
        .filter(col("min_hits") - col("lines") <= _FURTHER_LINES)
        .groupBy("sheet_id", "line_count")
        .agg(F.max("rarity").alias("max_holders"), F.max("min_hits").alias("min_hits"))
    )
