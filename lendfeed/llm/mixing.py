"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents in pseudorandom order, repeated once per allowed epoch. An entry's virtual
finish time is the cumulative size of its queue, including the entry, divided by its source's target. The mix is all
entries sorted by finish time and truncated at the budget, so every prefix of it also has the target proportions.

Only sizes and keys are sorted. Running totals use range partitions, so even a large source is spread across many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    sequence,
    try_divide,
    try_element_at,
    when,
)

from lendfeed.llm.columns import document_key, word_count
from lendfeed.llm.frames import (
    ScratchTables,
    checkpoint_result,
    wrap_rows,
    add_running_totals,
    unwrap_rows,
)
from lendfeed.operators.joins import join_lookup


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``schedule`` has one row per input row and epoch, with a one-based ``position`` if selected."""

    documents: DataFrame
    key: Column
    schedule: DataFrame

    def shares(self) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``size``, its source's ``source_size`` and ``target``, the number
        of ``copies`` in the mix, and their total size as ``taken``."""
        grouped = self.schedule.groupBy(
            "entry", "doc_id", "size", "source_size", "target"
        )
        copy_counts = grouped.agg(count("position").alias("copies")).drop("entry")
        return copy_counts.withColumn("taken", col("copies") * col("size"))

    def rows(self, position_col: str | None = None) -> DataFrame:
        """Return one row per selected copy of a document, with its training order in ``position_col`` if given.

        Input rows with the same ID, source and text are duplicates, and an arbitrary one represents them all.
        """
        selected = self.schedule.filter(col("position").isNotNull()).select(
            "key", "position"
        )
        mixed = (
            wrap_rows(self.documents, self.key)
            .dropDuplicates(["key"])
            .join(selected, "key")
        )
        return unwrap_rows(
            mixed, {position_col: col("position")} if position_col else {}
        )


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget, given as a fraction of the total corpus size, across the values of ``source``.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence assigned round-robin to
    the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times its source's size, and
    the excess is redistributed by weight. ``size`` defaults to the word count, but can be a token count, for example.

    Documents are never split, so a source can miss its target by about one document. Those of size 0 or null are never
    selected. Duplicate rows are queued separately. Ties in finish time go to the earlier source. The pseudorandom order
    depends only on the seed and the rows, so results are deterministic regardless of input partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "give weights and a budget that are not negative, and at least one epoch"
        )
    key = document_key("source", lit(seed).alias("seed"))
    size = greatest(word_count("text") if size is None else size, lit(0)).cast("long")
    queue = _source_sort_key(col("source"))
    doc_sizes = documents.select(
        "doc_id", queue.alias("queue"), key.alias("key"), size.alias("size")
    )

    with ScratchTables(documents.sparkSession) as scratch:
        entries = scratch.keep(
            doc_sizes.withColumn("entry", monotonically_increasing_id())
        )
        sources = entries.groupBy("queue").agg(F.sum("size").alias("source_size"))
        sources = add_running_totals(
            sources,
            ["queue"],
            {"number": lit(1), "source_end": col("source_size")},
            scratch,
        )
        sources = scratch.keep(sources.withColumn("weight", _source_weight(weights)))
        budget = round(
            budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        )
        sources = sources.withColumn(
            "target", _target_size(sources, budget, max_epochs)
        ).drop("number", "weight")

        queued = add_running_totals(
            entries, ["queue", "key", "entry"], {"end": col("size")}, scratch
        )
        epochs = explode(sequence(lit(1), lit(max_epochs)))
        cumulative_size = col("epoch") * col("source_size") - (
            col("source_end") - col("end")
        )
        schedule = join_lookup(queued, sources, ["queue"]).withColumn("epoch", epochs)
        schedule = schedule.withColumn(
            "finish", when(col("size") > 0, try_divide(cumulative_size, "target"))
        )

        is_eligible = col("finish").isNotNull()
        totals = {
            "position": is_eligible.cast("long"),
            "spent": is_eligible.cast("long") * col("size"),
        }
        sort_columns = ["finish", "queue", "epoch", "key", "entry"]
        ordered = add_running_totals(
            schedule.drop("end", "source_end"), sort_columns, totals, scratch
        )
        position = when(is_eligible & (col("spent") <= budget), col("position"))
        return MixPlan(
            documents, key, checkpoint_result(ordered.withColumn("position", position))
        )


def _source_sort_key(source: Column) -> Column:
    """Return a non-null key that sorts by source name, with nulls last."""
    return coalesce(concat(lit("+"), source.cast("string")), lit("null"))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        source_keys = array(*[_source_sort_key(lit(source)) for source in weights])
        weight_by_source = map_from_arrays(
            source_keys, lit([float(weight) for weight in weights.values()])
        )
        return coalesce(try_element_at(weight_by_source, "queue"), lit(0.0))
    return lit([float(weight) for weight in weights])[
        ((col("number") - 1) % len(weights)).cast("int")
    ]


def _target_size(sources: DataFrame, budget: int, max_epochs: int) -> Column:
    """Compute target sizes by water-filling: split the budget left by capped sources among the rest, by weight."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    target, prev_num_capped = lit(0.0), None
    while True:
        is_capped = target >= cap
        stats = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        num_capped, capped_size, uncapped_weight = stats.first()
        if not uncapped_weight or (
            prev_num_capped is not None and num_capped <= prev_num_capped
        ):
            return least(target, cap)
        target = weight * (budget - (capped_size or 0)) / uncapped_weight
        prev_num_capped = num_capped
