"""Mix sources to target weights using balanced sampling.

A source's sampling rate is its target size divided by its actual size. Each document gets
floor(rate) copies, plus one more with probability equal to the fractional part. The cube method
(Deville and Tillé, "Efficient balanced sampling", 2004) rounds these inclusion probabilities to
0 or 1 with a random walk that preserves each source's expected word and document counts.

The flight phase runs per block and leaves at most two documents undecided in each. These are
merged into new blocks and the phase repeats, so no task handles more than one block of a source at
a time. The landing phase rounds the last two to best match the target word count, with an error of
at most half the length of the longer document.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.llm.columns import WORD, text_or_empty
from vinledger.llm.workspace import workspace
from vinledger.operators.joins import attach_stats
from vinledger.runtime import Materialize, materialize

_ROW_KEY = ["doc_id", "source", "text_key"]
_NUM_CONSTRAINTS = 2
_ROUNDING_TOLERANCE = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_documents: int = 1024,
) -> DataFrame:
    """Compute how many `copies` of each row to include in the mix.

    `weights` provides a `weight` per `source`. A total of `budget` times the corpus word count is
    allocated to sources by weight. Each source is capped at `max_repeats` times its own word count,
    and any shortfall is redistributed to the others. Null is treated as a regular source. Sources
    without a positive weight get no allocation.

    Output rows also contain `doc_id`, `source`, `text_key`, `size` in words (0 for null text), and
    the source's `source_size` and `target`. Each row is a separate sampling unit, even if its id is
    null or duplicated. The sample depends on `seed`, but not on row order or partitioning.
    """
    if block_documents < 4 * _NUM_CONSTRAINTS:
        raise ValueError(
            f"A block must hold at least {4 * _NUM_CONSTRAINTS} documents."
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    with workspace(docs.sparkSession) as checkpoint:
        doc_sizes = docs.select(
            "doc_id", "source", F.xxhash64("text").alias("text_key"), word_count
        )
        # Number duplicate rows so that they are also distributed across blocks.
        row_counts = checkpoint(doc_sizes.groupBy(*doc_sizes.columns).count())
        numbered = row_counts.withColumn(
            "twin", F.explode(F.sequence(F.lit(1), "count"))
        ).drop("count")
        source_stats = row_counts.groupBy("source").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size"),
            F.ceil(F.sum("count") / block_documents).alias("blocks"),
        )
        source_weights = weights.groupBy(F.col("source").alias("named")).agg(
            F.sum("weight").alias("weight")
        )
        sources = checkpoint(
            source_stats.join(
                source_weights, F.equal_null("source", "named"), "left"
            ).drop("named")
        )
        with_targets = attach_stats(
            numbered, _with_targets(sources, budget, max_repeats), ["source"], _ROW_KEY
        )
        sampling_rate = F.zeroifnull(F.try_divide("target", "source_size"))
        units = with_targets.withColumns(
            {"copies": sampling_rate, "lot": F.xxhash64(F.lit(seed), *_ROW_KEY, "twin")}
        )
        sampled = _sample_copy_counts(
            units, block_documents // _NUM_CONSTRAINTS, checkpoint
        )
        copies = F.col("copies").cast("int")
        return materialize(
            sampled.select(*_ROW_KEY, "size", "source_size", "target", copies)
        )


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Resample documents according to `plan_mix` with the given options, preserving their ids."""
    plan = plan_mix(docs, weights, **options)
    copy_counts = plan.groupBy(F.struct(*_ROW_KEY).alias("key")).agg(
        F.sum("copies").alias("copies")
    )
    join_key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_key"))
    distinct_docs = docs.select(
        join_key.alias("key"), F.struct("*").alias("doc")
    ).dropDuplicates(["key"])
    sampled = distinct_docs.join(copy_counts.filter(F.col("copies") > 0), "key")
    return sampled.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc.*"
    )


def run_cube_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly round inclusion probabilities to 0 or 1, leaving at most two undecided.

    Preserves their sum, their size-weighted sum and each one's expectation. `sizes` must be sorted
    in descending order. Each step balances the largest undecided document against all the others,
    so large documents are decided while enough remain to compensate.
    """
    probs = probs.copy()
    while (
        len(
            undecided := np.flatnonzero(np.abs(probs - 0.5) < 0.5 - _ROUNDING_TOLERANCE)
        )
        > _NUM_CONSTRAINTS
    ):
        current_probs = probs[undecided]
        deviations = sizes[undecided] - sizes[undecided].mean()
        # Equal-sized documents can only offset each other, not a larger document.
        pivot = int(deviations[1] == deviations[-1])
        direction = -1 / len(undecided) - deviations * (
            deviations[pivot] / (deviations @ deviations or 1)
        )
        direction[pivot] += 1
        upper_ratios = direction / (1 - current_probs)
        lower_ratios = direction / current_probs
        forward_step = 1 / max(upper_ratios.max(), -lower_ratios.min())
        backward_step = 1 / max(lower_ratios.max(), -upper_ratios.min())
        is_forward = rng.random() * (forward_step + backward_step) < backward_step
        probs[undecided] = current_probs + direction * (
            forward_step if is_forward else -backward_step
        )
    is_decided = np.ones(len(probs), bool)
    is_decided[undecided] = False
    return np.where(is_decided, probs.round(), probs)


def run_cube_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities, minimising the error in total size and then in count."""
    (undecided,) = np.nonzero(probs % 1)

    def compute_error(rounding: tuple[int, ...]) -> tuple[float, float]:
        delta = rounding - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(product((0, 1), repeat=len(undecided)), key=compute_error)
    return rounded


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add each source's `target` by water-filling: uncapped sources absorb the remaining budget."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_words = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_words
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_scale,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(weight * scale, max_words)
            ).drop("weight")
        scale = next_scale


def _sample_copy_counts(
    units: DataFrame, merge_factor: int, checkpoint: Materialize
) -> DataFrame:
    """Round fractional `copies` to integers, recursively merging undecided rows into fewer blocks."""
    with_blocks = units.withColumn("block", F.pmod("lot", "blocks"))
    sampled = checkpoint(
        with_blocks.groupBy("source", "block").applyInArrow(
            _run_block_flight_phase, with_blocks.schema
        )
    )
    is_undecided = F.col("copies") % 1 != 0
    if sampled.filter(is_undecided).isEmpty():
        return sampled
    remaining = sampled.filter(is_undecided).withColumn(
        "blocks", F.ceil(F.col("blocks") / merge_factor)
    )
    return sampled.filter(~is_undecided).unionByName(
        _sample_copy_counts(remaining, merge_factor, checkpoint)
    )


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    block = block.sort_by(
        [("size", "descending"), ("lot", "ascending"), ("copies", "ascending")]
    )
    sizes = block["size"].to_numpy().astype(float)
    row_hashes = block["lot"].to_numpy().view(np.uint64)
    base_copies, probs = np.divmod(block["copies"].to_numpy(), 1)
    num_blocks = block["blocks"][0].as_py()
    probs = run_cube_flight_phase(
        probs, sizes, np.random.default_rng([int(row_hashes.sum()), num_blocks])
    )
    copies = base_copies + (
        run_cube_landing_phase(probs, sizes) if num_blocks == 1 else probs
    )
    return block.set_column(block.column_names.index("copies"), "copies", [copies])
