from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, monotonically_increasing_id

from queuetally.llm import queries
from queuetally.llm.mixing import apply_mix, plan_mix, compute_source_targets
from queuetally.workspace import materialize
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_rows,
    collect_sorted_tuples,
    split_words,
)


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def compute_capped_targets(rows):
    """Compute per-source targets for the standard mix, capping and redistributing until none exceeds its cap."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap_sources = [
            source
            for source, weight in weights.items()
            if budget_per_weight * weight > 2 * sizes[source]
        ]
        if not over_cap_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        targets |= {
            source: 2 * sizes[source]
            for source in over_cap_sources
            if weights.pop(source)
        }


def assert_meets_targets(plan_df, rows):
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for source, target in compute_capped_targets(rows).items():
        source_rows = rows_by_source[source]
        assert all(
            row.target == pytest.approx(target) and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_source_targets_match_hand_computed_values(spark):
    sizes_df = spark.createDataFrame(
        [("a", 10), ("b", 40), ("c", 100), ("d", 50)], "source string, size long"
    )
    targets_df = compute_source_targets(
        sizes_df, make_weights_df(spark, a=2, b=2, c=1), budget=0.9, max_copies=2
    )
    assert collect_sorted_tuples(targets_df, "source", "target") == [
        ("a", 20),
        ("b", 80),
        ("c", 80),
        ("d", 0),
    ]
    capped_targets_df = compute_source_targets(
        sizes_df, make_weights_df(spark, a=2, b=2, c=1), budget=5, max_copies=2
    )
    assert collect_sorted_tuples(capped_targets_df, "source", "target") == [
        ("a", 20),
        ("b", 80),
        ("c", 200),
        ("d", 0),
    ]


def test_deep_sampling_tree_meets_budget_without_length_bias(spark):
    sizes_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "id AS unit", "1 + id % 2 * 19 AS size"
    )
    plan_df = plan_mix(
        materialize(sizes_df), make_weights_df(spark, hot=1), budget=0.3, fan_in=16
    )
    assert abs(plan_df.agg(expr("sum(size * copies)")).first()[0] - 63_000) < 20
    assert [
        sampling_rate
        for _, sampling_rate in collect_sorted_tuples(
            plan_df.groupBy("size").avg("copies")
        )
    ] == pytest.approx([0.3, 0.3], abs=0.02)
    assert not any(
        node in get_physical_plan(plan_df)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    def sample_units(n_partitions, seed):
        sizes_df = spark.range(0, 50, 1, n_partitions).selectExpr(
            "'a' AS source", "id AS unit", "5 AS size"
        )
        return collect_sorted_tuples(
            plan_mix(
                sizes_df, make_weights_df(spark, a=1), budget=0.5, seed=seed
            ).filter("copies = 1"),
            "unit",
        )

    baseline = sample_units(1, seed=0)
    assert len(baseline) == 25
    assert baseline == sample_units(5, seed=0) != sample_units(1, seed=1)


def test_edge_case_rows(spark):
    sources = {7: "b", 8: None, None: None, 2: "wordless", 3: "wordless", 12: "É"}
    rows = [
        (doc_id, text, sources.get(doc_id, "Z"))
        for doc_id, text in make_edge_case_rows()
    ]
    docs_df = make_documents_df(spark, rows, clashing=["unit", "size", "copies", "row"])
    plan_df = queries.plan_standard_mix(docs_df)
    assert_meets_targets(plan_df, rows)
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (doc_id, "extra")
        for doc_id, copies in collect_sorted_tuples(plan_df, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert collect_sorted_tuples(mixed_df, "doc_id", "copies") == sort_rows(expected)


def test_copy_counts_are_rounded_per_row_in_large_duplicate_group(spark):
    rows = [
        (1, "one two three", source) for source in ("a", "b", None) for _ in range(200)
    ]
    rows += [(doc_id, "four five", "b") for doc_id in range(2, 50)]
    docs_df = materialize(
        make_documents_df(spark, rows).withColumn(
            "position", monotonically_increasing_id()
        )
    )
    plan_df = materialize(queries.plan_standard_mix(docs_df))
    assert_meets_targets(plan_df, rows)
    mixed_df = materialize(apply_mix(docs_df, plan_df))
    planned_counts_df = (
        plan_df.filter("copies > 0").groupBy("doc_id", "source").sum("copies")
    )
    assert collect_sorted_tuples(
        mixed_df.groupBy("doc_id", "source").count()
    ) == collect_sorted_tuples(planned_counts_df)
    assert set(Counter(collect_sorted_tuples(mixed_df, "position")).values()) == {1, 2}
    assert collect_sorted_tuples(
        apply_mix(docs_df.repartition(5), plan_df), "position"
    ) == collect_sorted_tuples(mixed_df, "position")


def test_empty_table(spark):
    docs_df = make_documents_df(spark, [])
    assert apply_mix(docs_df, queries.plan_standard_mix(docs_df)).collect() == []


def test_sample_corpus_meets_targets(spark, sample_dir):
    rows = read_rows(sample_dir, columns=["doc_id", "text", "source"])
    plan_df = queries.source_mix(spark, sample_dir)
    assert_meets_targets(plan_df, rows)
    assert collect_sorted_tuples(
        plan_df.filter("taken = size * copies"), "doc_id", "size"
    ) == sort_rows((doc_id, len(split_words(text))) for doc_id, text, _ in rows)
