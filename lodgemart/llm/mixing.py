"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source's target is first filled with complete epochs. For the remainder, each document gets a
sampling key (an exponential variate divided by its quality), and documents are selected in key
order until their cumulative word count reaches the remaining budget. The prefix sum is distributed,
so no source has to fit in a single task, and it yields one cutoff key per source. Applying a plan
therefore only needs a lookup join on source, never a document-level join. Only built-in Spark
functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.texts import WORD_PATTERN
from lodgemart.operators.joins import null_safe_lookup_join
from lodgemart.operators.scans import ordered_scan, row_number, running_sum
from lodgemart.sources.scratch import staged

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

MIN_QUALITY = 1e-9


def fixed_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign ``weights`` by source name, using ``default_weight`` for unlisted sources."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
    )
    weight = F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default_weight))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted by code point, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.isnull("source"))
        ranked = ordered_scan(flagged, [], ["unnamed", "source"], place=row_number())
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )

    return assign_weights


@dataclass(frozen=True)
class SourceMixer:
    """Allocates a budget of ``share`` times the total word count across sources by ``weighting``.

    Each source is capped at ``max_epochs`` times its own word count, and the excess is
    redistributed to the other sources by weight. Sources without a positive weight are not sampled.
    ``quality`` names a column of sampling weights; if unset, each text's distinct-word ratio is
    used. Null, NaN and non-positive quality values are replaced with ``MIN_QUALITY``.

    Sampling is deterministic, and each source misses its target by at most half a document. Null
    texts have zero words, and a null source is treated as a regular source. Duplicate rows all
    count and are sampled together. Other columns do not affect sampling, regardless of their names.
    Empty input produces an empty result.
    """

    weighting: Weighting
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    id_column: str = "doc_id"
    text: str = "text"
    source: str = "source"
    quality: str | None = None

    def decisions(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``source``, ``size``, ``source_size``, ``target`` and ``copies``."""
        doc_stats = staged(self._measured(docs).drop("row"))
        return self._with_copies(doc_stats, self._plan(doc_stats)).select(
            F.col("id").alias(self.id_column),
            "source",
            "size",
            "source_size",
            "target",
            "copies",
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with all input columns and one row per sampled copy."""
        doc_stats = self._measured(docs)
        with_copies = self._with_copies(
            doc_stats, self._plan(staged(doc_stats.drop("row")))
        )
        exploded = with_copies.select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        )
        return exploded.select("row.*")

    def _measured(self, docs: DataFrame) -> DataFrame:
        text = F.coalesce(F.col(self.text).cast("string"), F.lit(""))
        tokenized = docs.select(
            F.struct("*").alias("row"),
            F.col(self.id_column).alias("id"),
            F.col(self.source).cast("string").alias("source"),
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
            F.when(F.isnull(self.id_column), F.xxhash64(text)).alias("instead_of_id"),
        )
        distinct_ratio = F.try_divide(
            F.size(F.array_distinct("words")), F.size("words")
        )
        quality = (
            F.col("row")[self.quality].cast("double")
            if self.quality
            else distinct_ratio
        )
        hash_bits = F.shiftrightunsigned(
            F.xxhash64("id", "instead_of_id", F.lit(self.seed)), 12
        )
        exponential = -F.ln((hash_bits + 0.5) / 2**52)
        sampling_key = exponential / F.greatest(
            F.nanvl(quality, F.lit(0.0)), F.lit(MIN_QUALITY)
        )
        word_count = F.size("words").cast("bigint")
        return tokenized.select(
            "row", "id", "source", word_count.alias("size"), sampling_key.alias("key")
        )

    def _plan(self, doc_stats: DataFrame) -> DataFrame:
        """Compute each source's target, complete ``epochs`` and partial-epoch cutoff ``last_key``."""
        budgets = self._budgets(doc_stats)
        sizes_by_key = staged(
            doc_stats.groupBy("source", "key").agg(F.sum("size").alias("size"))
        )
        running_totals = ordered_scan(
            sizes_by_key, ["source"], ["key"], so_far=running_sum("size")
        )
        cutoffs = (
            null_safe_lookup_join(running_totals, budgets, "source")
            .filter("so_far - size / 2 < target - epochs * source_size")
            .groupBy("source")
            .agg(F.max("key").alias("last_key"))
        )
        return staged(null_safe_lookup_join(budgets, cutoffs, "source", "left"))

    def _budgets(self, doc_stats: DataFrame) -> DataFrame:
        source_sizes = staged(
            doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        weighted = self.weighting(source_sizes).selectExpr(
            "source", "source_size", "greatest(nanvl(double(weight), 0), 0) AS weight"
        )
        sources = staged(weighted)
        target = F.least(self._cap(), F.col("weight") * self._level(sources))
        targets = sources.select("source", "source_size", target.alias("target"))
        return targets.withColumn(
            "epochs", F.expr("int(target / greatest(source_size, 1))")
        )

    def _cap(self) -> Column:
        return float(self.max_epochs) * F.col("source_size")

    def _level(self, sources: DataFrame) -> float:
        """Compute words per unit of weight by water-filling until no more sources are capped."""
        level, prev_capped_count = 0.0, None
        while True:
            is_capped = (F.col("weight") > 0) & (self._cap() <= F.col("weight") * level)
            capped_count, capped_size, total_size, uncapped_weight = sources.agg(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
                F.sum("source_size"),
                # Sum as decimal so the result does not depend on row order.
                F.sum(F.when(~is_capped, F.col("weight").cast("decimal(26, 12)"))),
            ).first()
            if capped_count == prev_capped_count or not uncapped_weight:
                return level
            remaining_budget = self.share * total_size - self.max_epochs * capped_size
            level = max(level, remaining_budget / float(uncapped_weight))
            prev_capped_count = capped_count

    @staticmethod
    def _with_copies(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
        joined = null_safe_lookup_join(doc_stats, plan, "source")
        return joined.withColumn("copies", F.expr("epochs + if(key <= last_key, 1, 0)"))
