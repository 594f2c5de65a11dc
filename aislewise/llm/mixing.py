"""Mix sources to target weights using balanced sampling (the cube method).

A source with a sampling rate of 1.4 contributes every document once, plus a second copy with
probability 0.4. Independent sampling would miss the target by a few long documents. The cube method
(Deville and Tillé, 2004) instead runs a random walk on the inclusion probabilities, preserving the
expected word and document counts, until nearly all of them are 0 or 1. This is the *flight phase*.
The *landing phase* rounds the dozen that remain in each source.

To scale to sources of any size, the flight phase runs on small blocks. Undecided documents (those
with a fractional probability) are merged into new blocks for the next pass.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.batches import map_texts
from aislewise.llm.corpus import KEY, wrap_rows, key_columns, repeated, with_salt
from aislewise.llm.words import Words
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import staged

# The flight phase stops at this many undecided documents; landing enumerates all their roundings.
LANDING_SIZE = 12

# Each block defers its longest documents to the next pass, where similar sizes can balance them.
_DEFERRED = 48
_MAX_UNDECIDED = _DEFERRED + LANDING_SIZE

# Acceptable error in the landing phase, as a fraction of the source's target.
_TOLERANCE = 1e-4

# Probabilities this close to 0 or 1 are snapped to that value to absorb floating-point error.
_SNAP_TOLERANCE = 1e-9


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Build an expression that maps each source name to its weight."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit(list(weights))[source_index % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    block_size: int = 2048,
) -> DataFrame:
    """Compute how many ``copies`` of each row (``doc_id``, ``text``, ``source``) to sample.

    Sizes are word counts; see ``source_targets`` for the other arguments. Each output row includes
    its ``size`` and its source's ``source_size`` and ``target``. The result is deterministic for a
    given seed, regardless of partitioning. Null and empty texts have size 0, null sources form one
    source, and null or duplicate ids get no special treatment. Documents are never truncated.
    Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    if block_size < 2 * _MAX_UNDECIDED:
        raise ValueError(f"block_size must be at least {2 * _MAX_UNDECIDED}")
    stratum = F.xxhash64("source").alias("stratum")
    texts = docs.select("doc_id", *key_columns(), "source", stratum, "text")
    sizes = staged(map_texts(texts, lambda texts: [Words(texts).counts], "size bigint"))
    targets = source_targets(sizes, weight, budget, max_copies)
    num_blocks = F.ceil(F.col("documents") / block_size).alias("blocks")
    targets = staged(targets.select(stratum, "source_size", "target", num_blocks))

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = lookup_join(with_salt(sizes, KEY, seed), targets, ["stratum"]).withColumn(
        "copies", sampling_rate
    )
    max_blocks = targets.agg(F.max("blocks")).first()[0] or 1
    sample = _balanced_sample(units, max_blocks, block_size // _MAX_UNDECIDED)
    return sample.select(
        "doc_id",
        *KEY,
        "source",
        "size",
        "source_size",
        "target",
        F.col("copies").cast("int"),
    )


def mix_corpus(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, replicating documents per ``plan_mix`` and preserving all columns.

    Rows with the same id, text and source are represented by one arbitrary row.
    """
    join_keys = [*KEY, "stratum"]
    plan = plan_mix(docs, weight, budget, max_copies, seed)
    sampled = plan.filter(F.col("copies") > 0).withColumn(
        "stratum", F.xxhash64("source")
    )
    copies = staged(sampled.groupBy(*join_keys).agg(F.sum("copies").alias("copies")))
    rows = (
        wrap_rows(docs)
        .withColumn("stratum", F.xxhash64("row.source"))
        .dropDuplicates(join_keys)
    )
    return repeated(rows.join(copies, join_keys), "copies").select("row.*")


def source_targets(
    sizes: DataFrame, weight: Column, budget: float, max_copies: int
) -> DataFrame:
    """Allocate ``budget`` times the total ``size`` across sources in proportion to ``weight``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``documents``; null and
    negative weights count as 0. Each target is capped at ``max_copies`` times its source's size,
    and the excess is redistributed by weight to the other sources, up to their own caps. The
    unpartitioned windows run on aggregated data, with one row per source.
    """
    if budget < 0 or max_copies < 1 or max_copies % 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be a positive integer"
        )
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("cap", max_copies * F.col("source_size").cast("double"))
    )
    # Water-filling: sources reach their caps in this order. Each row computes the remaining words
    # per unit of weight if all preceding sources are capped; the maximum spends the budget exactly.
    fill_order = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    preceding_rows = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def subtract_preceding(total: Column, column: str) -> Column:
        return total - F.coalesce(F.sum(column).over(preceding_rows), F.lit(0.0))

    remaining_words = subtract_preceding(
        budget * F.sum("source_size").over(all_rows), "cap"
    )
    remaining_weight = subtract_preceding(F.sum("weight").over(all_rows), "weight")
    candidates = sources.withColumn(
        "offer",
        F.when(F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)),
    )
    words_per_weight = F.coalesce(F.max("offer").over(all_rows), F.lit(0.0))
    target = F.least(words_per_weight * F.col("weight"), F.col("cap")).alias("target")
    return candidates.select("source", "source_size", "documents", "weight", target)


def _balanced_sample(units: DataFrame, max_blocks: int, merge_factor: int) -> DataFrame:
    """Round ``copies`` per block, recursively merging undecided rows of ``merge_factor`` blocks."""
    rounded = (
        units.withColumn("block", F.pmod("lot", "blocks"))
        .groupBy("stratum", "block")
        .applyInArrow(_round_block, units.schema)
    )
    if max_blocks == 1:
        return rounded
    rounded = staged(rounded)
    is_decided = F.col("copies") == F.floor("copies")
    remaining = rounded.filter(~is_decided).withColumn(
        "blocks", F.ceil(F.col("blocks") / merge_factor)
    )
    remaining = _balanced_sample(
        remaining, math.ceil(max_blocks / merge_factor), merge_factor
    )
    return rounded.filter(is_decided).unionByName(remaining)


def _round_block(block: pa.Table) -> pa.Table:
    block = block.drop_columns("block").sort_by(
        [("size", "descending"), ("lot", "ascending")]
    )
    num_blocks = block["blocks"][0].as_py()
    salts = block["lot"].to_numpy().view(np.uint64)
    rng = np.random.default_rng([num_blocks, int(salts.sum())])
    sizes = block["size"].to_numpy().astype(float)
    probs, base_copies = np.modf(block["copies"].to_numpy())

    if num_blocks > 1:
        probs[_DEFERRED:] = run_flight_phase(probs[_DEFERRED:], sizes[_DEFERRED:], rng)
    else:
        probs = _run_flight_and_landing(
            probs, sizes, _TOLERANCE * block["target"][0].as_py(), rng
        )
    return block.set_column(
        block.column_names.index("copies"), "copies", [base_copies + probs]
    )


def _run_flight_and_landing(
    probs: np.ndarray, sizes: np.ndarray, tolerance: float, rng: np.random.Generator
) -> np.ndarray:
    """Round all inclusion probabilities in a source's final block to 0 or 1.

    The flight phase can leave a document that is too long for the landing phase to balance. In
    that case, balance takes priority over the document's exact inclusion probability: it is
    rounded first, and the flight phase is retried on the rest.
    """
    initial_probs, attempts = probs, []

    def compute_errors(attempt: np.ndarray) -> tuple[float, float]:
        """Return an attempt's word and document count errors in excess of their tolerances."""
        delta = attempt - initial_probs
        return max(abs(delta @ sizes) - tolerance, 0), max(abs(delta.sum()) - 1, 0)

    for _ in range(LANDING_SIZE):
        attempts.append(
            landing(run_flight_phase(probs, sizes, rng), sizes, tolerance, rng)
        )
        if (
            not any(compute_errors(attempts[-1]))
            or np.count_nonzero(probs % 1 * sizes) <= LANDING_SIZE
        ):
            break
        probs = _round_longest(probs, sizes)
    return min(attempts, key=compute_errors)


def _round_longest(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the first fractional probability in the direction that is easier to rebalance.

    The next longest documents restore the word count, and the shortest restore the document count.
    """
    longest, *others = np.flatnonzero(probs % 1 * sizes)
    included = probs * sizes
    excluded = (1 - probs) * sizes
    adjusted = probs.copy()
    adjusted[longest] = (
        excluded[longest] / included[others].sum()
        < included[longest] / excluded[others].sum()
    )

    for weights, order in (
        (sizes, others),
        (np.ones(len(sizes)), others[::-1]),
        (sizes, others),
    ):
        excess = (adjusted - probs) @ weights
        slack = weights[order] * (
            adjusted[order] if excess > 0 else 1 - adjusted[order]
        )
        correction = np.clip(abs(excess) - (slack.cumsum() - slack), 0, slack)
        adjusted[order] -= np.sign(excess) * correction / weights[order]
    return _snap_probabilities(adjusted)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but ``LANDING_SIZE`` probabilities, preserving sum, weighted sum and expectations.

    Three documents and two constraints leave a null space: the cross product of their sizes with
    (1, 1, 1). Many triples are updated at once, each along its own null vector until one of its
    probabilities reaches 0 or 1. With documents sorted by descending size, the longest are decided
    while many others remain to balance them, and short ones are left for the landing phase.
    """
    probs = _snap_probabilities(probs)
    while len(undecided := np.flatnonzero(probs % 1)) > LANDING_SIZE:
        num_long_pairs = (
            np.count_nonzero(2 * sizes[undecided] >= sizes[undecided[1]]) // 2
        )
        num_triples = max(
            1, min(num_long_pairs, len(undecided) // 3, len(undecided) - LANDING_SIZE)
        )
        triples = np.c_[
            undecided[: 2 * num_triples].reshape(-1, 2), undecided[-num_triples:]
        ]
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)

        current = probs[triples]
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(num_triples) * (forward + backward) < backward,
            forward,
            -backward,
        )
        probs[triples] = _snap_probabilities(current + step[:, None] * direction)
    return probs


def landing(
    probs: np.ndarray, sizes: np.ndarray, tolerance: float, rng: np.random.Generator
) -> np.ndarray:
    """Round the fractional probabilities, balancing word count first and document count second.

    Ties between roundings are broken by sampling in proportion to their likelihood.
    """
    undecided = np.flatnonzero(probs % 1)
    roundings = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = roundings - probs[undecided]
    for weights, allowed_error in (
        (sizes[undecided], tolerance),
        (np.ones(len(undecided)), 1.0),
    ):
        errors = np.abs(deltas @ weights)
        deltas = deltas[errors <= max(errors.min() + _SNAP_TOLERANCE, allowed_error)]

    likelihood = np.prod(1 - np.abs(deltas), axis=1)
    rounded = probs.copy()
    rounded[undecided] += deltas[
        rng.choice(len(deltas), p=likelihood / likelihood.sum())
    ]
    return rounded.round()


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each triple's largest step along ``direction`` that keeps probabilities in [0, 1]."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=1
        )


def _snap_probabilities(probs: np.ndarray) -> np.ndarray:
    return np.where(
        np.abs(probs - probs.round()) < _SNAP_TOLERANCE, probs.round(), probs
    )
