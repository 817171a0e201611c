"""Mix sources to target weights, using only built-in Spark functions.

Each source contributes all its documents for as many full epochs as fit in its target. The remainder is filled by
weighted sampling without replacement, following Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir"
(2006): a document's sampling key is an exponential draw divided by its quality, and documents are selected in
ascending key order until their cumulative word count reaches the remainder.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint, materialize_to_parquet
from tillsift.common.skew import (
    Groups,
    WindowScan,
    group_sum,
    join_null_safe,
    skew_aware_join,
    running_sum,
)
from tillsift.functions.draws import uniform
from tillsift.llm.rows import WHITE_SPACE, text_or_empty

_LEAST, _GREATEST = 1e-300, 1e300


def prose_quality() -> Column:
    """Return a quality score that is near 1 for prose and drops steeply with the fraction of symbols and digits."""
    non_prose_chars = F.length(
        F.regexp_replace(text_or_empty(), r"""[a-z \p{L}\p{M}\s.,;:?'"()-]+""", "")
    )
    return F.pow(
        1 - non_prose_chars / F.greatest(F.length(text_or_empty()), F.lit(1)), 8
    )


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    A total of `budget` times the corpus word count is allocated by weight, with each source capped at `max_epochs`.

    `weights` is either a mapping from source to weight, where unlisted sources get zero, or a sequence assigned
    cyclically to the sources sorted by name, nulls last. `quality` returns a document's sampling weight; documents
    with null, NaN or non-positive quality are sampled last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    quality: Callable[[], Column] = prose_quality
    seed: int = 0


def _compute_sizes_and_keys(
    docs: DataFrame, config: MixConfig, passthrough_col: Column
) -> DataFrame:
    """Select `passthrough_col`, `source`, the word count as `size`, and the log of the sampling key as `key`."""
    exponential = F.greatest(
        -F.log1p(-uniform("doc_id, text", config.seed, "mix")), F.lit(_LEAST)
    )
    quality = F.least(
        F.greatest(F.nanvl(config.quality().cast("double"), F.lit(0.0)), F.lit(_LEAST)),
        F.lit(_GREATEST),
    )
    return docs.select(
        passthrough_col,
        F.col("source").cast("string"),
        F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+"))
        .cast("long")
        .alias("size"),
        (F.ln(exponential) - F.ln(quality)).alias("key"),
    )


def _scan_sources(
    sources: DataFrame, order_col: Column, **scans: WindowScan
) -> DataFrame:
    ordered = sources.withColumns({"whole": F.lit(0), "place": order_col})
    return (
        Groups.of(ordered, "whole")
        .with_scans(["place", "source"], **scans)
        .drop("whole", "place")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    ranked = _scan_sources(sources, F.isnull("source"), rank=running_sum(F.lit(1)))
    weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    ).drop("rank")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count, redistributing the excess of capped sources (water-filling).

    Sources reach their caps in order of cap / weight. For each source, assuming that all earlier ones are capped gives
    a lower bound on the words per unit weight. The bound is tight for one source, so the maximum is the exact value.
    """
    sources = checkpoint(
        _with_weights(sources, config.weights).withColumn(
            "cap", F.col("source_size") * config.max_epochs
        )
    )
    word_budget = config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap, weight = F.col("cap"), F.col("weight")
    ordered = _scan_sources(
        sources.filter("weight > 0"),
        cap / weight,
        caps=running_sum(cap),
        weights=running_sum(weight),
        all_weights=group_sum(weight),
    )
    lower_bound = (word_budget - F.expr("caps - cap")) / F.expr(
        "greatest(all_weights - weights, 0) + weight"
    )
    words_per_weight = ordered.agg(F.max(lower_bound)).first()[0] or 0.0
    return sources.withColumn(
        "target",
        F.least(cap.cast("double"), F.greatest(weight * words_per_weight, F.lit(0.0))),
    )


def _find_cutoff(candidates: DataFrame, order_col: str) -> DataFrame:
    """Find the value of `order_col` at which each source's cumulative size reaches `wanted`.

    In the result, `wanted` is the number of words still needed from the rows at that value.
    """
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source").orderBy(order_col)
    )
    return (
        candidates.groupBy("source", "wanted", order_col)
        .agg(F.sum("size").alias("words"))
        .withColumn("wanted", F.col("wanted") - cumulative_words + F.col("words"))
        .filter("wanted BETWEEN 1 AND words")
    )


def _build_sampling_plan(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, `target`, full `epochs`, cutoff `last_key` and fraction `last_share` taken at it.

    Each source is sorted in two stages: first by key range, then by key within the range that contains the cutoff.
    The log of a key has density below 1/e for any quality distribution. With n documents in a source and ranges of
    width 1/sqrt(n), neither stage therefore sends much more than sqrt(n) rows to one task.
    """
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sqrt(F.count("*")).alias("fineness")
    )
    sources = _with_targets(checkpoint(sources), config).selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS wanted",
    )
    quotas = sources.filter("wanted > 0").select("source", "fineness", "wanted")
    candidates = skew_aware_join(doc_stats, quotas, ["source"]).withColumn(
        "range", F.expr("floor(key * fineness)")
    )
    in_cutoff_range = skew_aware_join(
        candidates.drop("wanted"),
        _find_cutoff(candidates, "range"),
        ["source", "range"],
    )
    cutoffs = _find_cutoff(in_cutoff_range, "key").selectExpr(
        "source", "key AS last_key", "wanted / words AS last_share"
    )
    return join_null_safe(
        sources.select("source", "source_size", "target", "epochs"),
        cutoffs,
        ["source"],
        "left",
    )


def _with_passes(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    passes_sql = "epochs + CASE WHEN key < last_key THEN 1 WHEN key = last_key THEN last_share ELSE 0 END"
    return skew_aware_join(doc_stats, plan, ["source"]).withColumn(
        "passes", F.expr(passes_sql)
    )


def allocate_word_budget(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words each input row contributes to the mix.

    Returns `doc_id`, its word count `size`, `source_size`, the source's `target`, the words `taken` (including
    repeats) and `source`. The last document sampled from a source is taken partially to meet the target exactly.

    Null sources and ids are treated as regular values. Sampling keys are hashed from id and text, so results are
    deterministic under any partitioning. Identical rows are sampled together and split a partial allocation equally.
    """
    doc_stats = materialize_to_parquet(
        _compute_sizes_and_keys(docs, config, F.col("doc_id"))
    )
    return _with_passes(doc_stats, _build_sampling_plan(doc_stats, config)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "bigint(round(size * passes)) AS taken",
        "source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row unchanged as many times as `allocate_word_budget` selects it. No text is truncated or shuffled.

    A partial copy is included in full if at least half of it is allocated. Rows with no words are dropped.
    """
    plan = _build_sampling_plan(
        materialize_to_parquet(_compute_sizes_and_keys(docs, config, F.col("doc_id"))),
        config,
    )
    rows = _with_passes(
        _compute_sizes_and_keys(docs, config, F.struct("*").alias("row")), plan
    )
    return rows.selectExpr(
        "inline(array_repeat(row, if(size > 0, int(round(passes)), 0)))"
    )
