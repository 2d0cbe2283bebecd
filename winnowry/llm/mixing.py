"""Mix data sources to target weights, with a cap on the number of epochs per source.

The word budget is allocated in proportion to weight. A source that would exceed ``max_epochs`` is capped, and its
excess is redistributed to the others until none exceeds the cap. Each source's target is then split into full
epochs, which include every document, and a partial epoch, which samples documents in seeded random order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    expr,
    get,
    isnull,
    least,
    lit,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from winnowry.llm.words import extract_words
from winnowry.operators.joins import fits_broadcast, lookup_join
from winnowry.operators.ordering import with_row_number, cumulative_frame
from winnowry.workspace import materialize

_DRAW_BITS, _DIGIT_BITS = 64, 10


@dataclass(frozen=True)
class MixConfig:
    """Mixing parameters. ``budget`` is the output size as a multiple of the corpus size, in words.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a sequence of
    weights assigned round-robin to the sources in code point order, with the null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the ``repetitions`` of each ``doc_id, source, text`` row and the resulting word count, ``taken``.

    ``size`` is the row's word count; ``source_size`` and ``target`` refer to its source. Documents are never
    split, so a source deviates from its target by at most half a document. If every source is capped, the
    remaining budget is unused. The result does not depend on partitioning.

    A null source is treated like any other, and null or empty text has size 0. Rows with the same id and text all
    count and are sampled as a unit. Other columns are ignored, and empty input gives empty output.
    """
    doc_sizes = _compute_document_sizes(documents, config)
    planned = _with_repetitions(doc_sizes, _build_source_plans(doc_sizes, config))
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repetitions AS taken",
        "key.source",
        "repetitions",
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset: each row, with all its columns, repeated as many times as ``plan_mix`` specifies."""
    plans = _build_source_plans(_compute_document_sizes(documents, config), config)
    planned = _with_repetitions(
        documents.select(
            *_source_key_and_sample_hash(config), struct("*").alias("row")
        ),
        plans,
    )
    return planned.selectExpr("inline(array_repeat(row, int(repetitions)))")


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count to each ``source_size, weight`` row. Each pass collects only three aggregates."""
    capacity = col("source_size") * float(max_epochs)
    budget_words = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # Water-filling: words per unit of weight never decreases, so each pass either caps more sources or is the last.
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= capacity
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, capacity)
            )
        words_per_weight = max(
            words_per_weight, (budget_words - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _source_key_and_sample_hash(config: MixConfig) -> list[Column]:
    """Return a non-null join key that sorts the null source last, and a seeded hash that sets the sampling order."""
    key = struct(isnull("source").alias("unnamed"), "source")
    return [
        key.alias("key"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    ]


def _compute_document_sizes(documents: DataFrame, config: MixConfig) -> DataFrame:
    word_count = size(extract_words()).cast("long").alias("size")
    return materialize(
        documents.select("doc_id", *_source_key_and_sample_hash(config), word_count)
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        map_args = [
            lit(value)
            for name in weights
            if name is not None
            for value in (name, float(weights[name]))
        ]
        mapped_weight = create_map(*map_args).cast("map<string, double>")[
            col("key.source")
        ]
        weight = when(col("key.unnamed"), float(weights.get(None, 0))).otherwise(
            zeroifnull(mapped_weight)
        )
        return sources.withColumn("weight", weight)
    round_robin_weight = get(
        lit([float(weight) for weight in weights]),
        expr(f"int((place - 1) % {len(weights)})"),
    )
    return with_row_number(sources, [], ["key"], "place").select(
        *sources.columns, round_robin_weight.alias("weight")
    )


def _build_source_plans(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, its number of full epochs, and the hash cutoff for its partial epoch."""
    sources = materialize(
        doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    )
    targets = allocate_targets(
        materialize(_with_source_weights(sources, config.weights)),
        config.budget,
        config.max_epochs,
    )
    targets = targets.withColumn(
        "epochs", expr("zeroifnull(floor(try_divide(target, source_size)))")
    )
    cutoffs = _find_sampling_cutoffs(
        doc_sizes, targets.selectExpr("key", "target - epochs * source_size AS wanted")
    )
    return materialize(targets.join(cutoffs, "key", "left"))


def _find_sampling_cutoffs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find, per source, the sample hash at which the cumulative word count in hash order reaches ``wanted``.

    Uses radix selection to avoid sorting documents. Each pass sums word counts per hash bucket and narrows to the
    bucket containing the cutoff, so a source of any size sends only one sum per digit value to a single task.
    """
    ranges = sources.withColumns(
        {"low": lit(-(2**63)), "high": lit(2**63 - 1), "words": lit(0)}
    )
    can_broadcast = fits_broadcast(ranges)
    cumulative_window = cumulative_frame(Window.partitionBy("key").orderBy("low"))
    for shift in [*range(_DRAW_BITS - _DIGIT_BITS, 0, -_DIGIT_BITS), 0]:
        candidates = lookup_join(
            doc_sizes, ranges, ["key"], small=can_broadcast, salt_by=["draw"]
        ).filter("draw BETWEEN low AND high")
        grouped = candidates.groupBy(
            "key", "wanted", shiftright("draw", shift).alias("digit")
        )
        buckets = grouped.agg(
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
            F.sum("size").alias("words"),
        )
        buckets = buckets.withColumn(
            "wanted",
            col("wanted") - (F.sum("words").over(cumulative_window) - col("words")),
        )
        ranges = materialize(
            buckets.filter("wanted > 0 AND wanted <= words").drop("digit")
        )
        if ranges.filter("low < high").isEmpty():
            break
    return ranges.selectExpr(
        "key", "low AS boundary", "words / 2 < wanted AS takes_boundary"
    )


def _with_repetitions(df: DataFrame, plans: DataFrame) -> DataFrame:
    is_sampled = "draw < boundary OR (draw = boundary AND takes_boundary)"
    planned = lookup_join(df, plans, ["key"], salt_by=["draw"])
    return planned.withColumn("repetitions", expr(f"epochs + IF({is_sampled}, 1, 0)"))
