"""Mix sources to target weights by pivotal sampling (Deville and Tillé, 1998), using built-in expressions.

A source's target sets the expected number of copies of each of its documents. The integer part is
guaranteed, and the fractional part is rounded pairwise: mass (expected word count) moves from one document
to the other, in a random direction that preserves both expectations, until one is rounded up or down. The
undecided one is paired with the next document. This runs in small groups, each passing its undecided document
to the next level of a tree reduction, so a large source is distributed across the cluster. Mass is conserved,
so a source misses its target by less than the size of its last undecided document, whereas the error of
independent Bernoulli sampling would grow with the square root of the number of documents.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from queuetally.llm.corpus import WORD_PATTERN, nest_row
from queuetally.operators.ranking import with_position
from queuetally.workspace import materialize


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized ``(doc_id, source, content, size, unit)`` row for each document.

    ``size`` is the word count, ``content`` is a hash of the id and text, and ``unit`` is a sampling unit id
    that also distinguishes rows with the same content.
    """
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            _content_hash().alias("content"),
            word_count.alias("size"),
        )
    )
    return materialize(
        _add_unit_ids(
            sizes,
            sizes.groupBy("content").count().filter("count > 1").select("content"),
        )
    )


def assign_cyclic_weights(df: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weight_cycle`` round-robin in code-point order of source, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        df.select("source")
        .distinct()
        .withColumn(
            "weight", array(*map(lit, weight_cycle))[source_index % len(weight_cycle)]
        )
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return ``(source, n_docs, source_size, target)``, allocating ``budget`` times the total word count by weight.

    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to the other
    sources by weight. A source without a positive weight gets a target of 0. Multiple weights for a source are summed.
    """
    sources = sizes.groupBy("source").agg(
        count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = _join_on_source(sources, weights, how="left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    cap = when(col("weight") > 0, col("source_size") * max_copies).otherwise(0)
    # Water-filling: sources reach their caps in order of cap / weight. Each row assumes all earlier sources are capped
    # and splits the remaining budget. Assuming too few or too many only lowers the share, so the maximum is correct.
    ascending_window = Window.orderBy(try_divide(cap, "weight"), "source")
    capped_size = (
        F.sum(cap).over(ascending_window.rowsBetween(Window.unboundedPreceding, 0))
        - cap
    )
    descending_window = Window.orderBy(try_divide(cap, "weight").desc(), desc("source"))
    uncapped_weight = F.sum("weight").over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    global_window = Window.partitionBy()
    remaining_budget = F.sum("source_size").over(global_window) * budget - capped_size
    shares = sources.withColumn("share", try_divide(remaining_budget, uncapped_weight))
    target = least(
        cap.cast("double"), F.max("share").over(global_window) * col("weight")
    )
    return shares.select("source", "n_docs", "source_size", target.alias("target"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to the output of ``compute_document_sizes``.

    The plan is deterministic for the given rows and ``seed``, regardless of row order or partitioning. ``fan_in``
    is the group size in the tree reduction. A null source is treated like any other. Null texts and texts without
    words get no copies, and long texts are never split. Duplicate rows are rounded individually, and null or
    duplicate ids have no effect. Empty input returns an empty plan.
    """
    targets = materialize(compute_source_targets(sizes, weights, budget, max_copies))
    with_rates = _join_on_source(sizes, targets).withColumn(
        "rate", try_divide("target", "source_size")
    )
    undecided = (
        with_rates.filter("size > 0 AND rate > floor(rate)")
        .groupBy("source", "unit", "rate")
        .agg(F.sum("size").alias("size"))
        .selectExpr("source", "unit", "size", "size * (rate - floor(rate)) AS mass")
    )
    max_source_docs = targets.agg(F.max("n_docs")).first()[0] or 0
    extra_copies = _select_units_to_round_up(
        undecided, max_source_docs, seed, fan_in
    ).withColumn("extra", lit(1))
    copies = expr("if(size > 0, int(floor(rate)) + coalesce(extra, 0), 0) AS copies")
    return _join_on_source(with_rates, extra_copies, "unit", how="left").select(
        *sizes.columns, "source_size", "target", copies
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` in the ``plan_mix`` output, leaving all columns unchanged."""
    plan = materialize(plan.select("source", "content", "unit", "copies"))
    duplicate_hashes = plan.filter("unit != content").select("content").distinct()
    rows = _add_unit_ids(
        nest_row(docs, source=col("source"), content=_content_hash()), duplicate_hashes
    )
    rows = _join_on_source(rows, plan.filter("copies > 0").drop("content"), "unit")
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _content_hash() -> Column:
    return xxhash64("doc_id", "text")


def _add_unit_ids(df: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
    """Add ``unit``: the row's ``content``, hashed with its position among duplicates if in ``duplicate_hashes``."""
    duplicate_hashes = materialize(duplicate_hashes)
    with_default_unit = df.withColumn("unit", col("content"))
    if duplicate_hashes.isEmpty():
        return with_default_unit
    # The serial number only breaks ties between fully identical rows, which lets their group span many tasks.
    tiebreakers = {
        "checksum": xxhash64(struct(*df.columns).cast("string")),
        "serial": monotonically_increasing_id(),
    }
    duplicates = materialize(
        df.join(duplicate_hashes, "content", "left_semi").withColumns(tiebreakers)
    )
    duplicates = with_position(duplicates, ["source", *tiebreakers], within=["content"])
    duplicates = duplicates.select(
        *df.columns, xxhash64("content", "position").alias("unit")
    )
    return (
        with_default_unit.join(duplicate_hashes, "content", "left_anti")
        .select(duplicates.columns)
        .union(duplicates)
    )


def _join_on_source(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join on ``source`` and ``keys``."""
    right_names = {name: f"right_{name}" for name in ("source", *keys)}
    join_conditions = [
        col(name).eqNullSafe(col(right_name))
        for name, right_name in right_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_names), join_conditions, how).drop(
        *right_names.values()
    )


def _select_units_to_round_up(
    undecided: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Return ``(source, unit)`` for the units whose fractional copy is rounded up to a whole one."""
    if fan_in < 2:
        raise ValueError("a duel takes two documents")
    selected_by_level, n_groups = [], max_source_docs
    while n_groups > 1:
        n_groups = -(-n_groups // fan_in)
        level = len(selected_by_level)
        candidate = struct(
            "size",
            "unit",
            "mass",
            _deterministic_uniform("duel", seed, level).alias("coin"),
        )
        groups = undecided.groupBy(
            "source", floor(_deterministic_uniform("group", seed, level) * n_groups)
        )
        # Process long documents first so that the one left undecided is likely to be short.
        candidates = groups.agg(
            sort_array(collect_list(candidate), asc=False).alias("entrants")
        )
        outcomes = materialize(
            candidates.select(
                "source", _pivotal_sample(col("entrants")).alias("outcome")
            )
        )
        selected_by_level.append(
            outcomes.select("source", explode("outcome.winners").alias("unit"))
        )
        undecided = outcomes.select(
            "source", "outcome.unit", "outcome.size", "outcome.mass"
        )
    selected_at_root = undecided.filter(
        _deterministic_uniform("duel", seed, len(selected_by_level)) * col("size")
        < col("mass")
    )
    return reduce(
        DataFrame.union, selected_by_level, selected_at_root.select("source", "unit")
    )


def _deterministic_uniform(salt: str, seed: int, level: int) -> Column:
    """Return a hash-based uniform value in [0, 1) for each unit, so that task retries draw the same value."""
    hash_value = xxhash64(lit(salt), lit(seed), lit(level), "source", "unit")
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)


def _pivotal_sample(candidates: Column) -> Column:
    """Run pivotal sampling over one group.

    Return a struct with the ``unit``, ``size`` and ``mass`` of the candidate left undecided, and ``winners``,
    the units that were rounded up.
    """

    def build_state(undecided: Column, mass: Column, selected: Column) -> Column:
        fields = {
            "unit": undecided["unit"],
            "size": undecided["size"],
            "mass": mass,
            "winners": selected,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def round_pair(acc: Column, candidate: Column) -> Column:
        total_mass = acc["mass"] + candidate["mass"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            rounded_up_state = build_state(
                donor,
                total_mass - recipient["size"],
                array_append(acc["winners"], recipient["unit"]),
            )
            return when(total_mass >= recipient["size"], rounded_up_state).otherwise(
                build_state(recipient, total_mass, acc["winners"])
            )

        max_gain = least(acc["size"] - acc["mass"], candidate["mass"])
        max_loss = least(candidate["size"] - candidate["mass"], acc["mass"])
        acc_gains_mass = candidate["coin"] * (max_gain + max_loss) < max_loss
        return when(acc_gains_mass, transfer_mass(acc, candidate)).otherwise(
            transfer_mass(candidate, acc)
        )

    initial_state = build_state(
        candidates[0], candidates[0]["mass"], array().cast("array<long>")
    )
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, round_pair
    )
