import random
from importlib.resources import files

from pyspark.sql.functions import col

from queuetally.llm import queries
from queuetally.llm.quality_rules import (
    BASE_POLICY,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    build_rule_mask,
)
from tests.compare import assert_matches_sql, get_physical_plan
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_sorted_tuples,
    write_dataset,
)

RULE_MEASUREMENTS_SQL = (
    files("queuetally.llm")
    .joinpath("sql/rule_measurements.sql")
    .read_text(encoding="utf-8")
)


def test_edge_case_rows_match_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    repetitive_rows = [
        (100 + n, "".join(rng.choices(["a", "a\x01", "1", " ", " ", "\n", "\t"], k=n)))
        for n in range(120)
    ]
    data_dir = write_dataset(tmp_path, make_edge_case_rows() + repetitive_rows)
    rule_results_df = queries.rule_verdicts(spark, data_dir)
    assert_matches_sql(
        rule_results_df.select(rule_results_df.columns[:7]),
        RULE_MEASUREMENTS_SQL,
        data_dir,
    )


def test_sample_corpus_matches_reference_sql_and_keeps_high_quality_documents(
    spark, sample_dir
):
    rule_results_df = queries.rule_verdicts(spark, sample_dir)
    assert_matches_sql(
        rule_results_df.select(rule_results_df.columns[:7]),
        RULE_MEASUREMENTS_SQL,
        sample_dir,
    )
    assert rule_results_df.filter("base_failed AND kept").isEmpty()
    is_kept_by_id = dict(
        collect_sorted_tuples(
            rule_results_df.filter("NOT base_failed"), "doc_id", "kept"
        )
    )
    label_matches = [
        is_kept_by_id[doc_id] == label
        for doc_id, label in read_rows(sample_dir, "labels", ["doc_id", "quality"])
        if doc_id in is_kept_by_id
    ]
    assert sum(label_matches) > 0.95 * len(label_matches)


def test_metrics_match_hand_computed_values(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "a b c\n \na b c\n \né# <A1>"), (2, "x x x x"), (3, None)],
        ["n_words", "failures"],
    )
    metrics_df = compute_quality_metrics(docs_df)
    assert collect_sorted_tuples(
        metrics_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ) == [
        (1, 8, 12, 3, 1, 6),
        (2, 4, 4, 0, 0, 4),
        (3, 0, 0, 0, 0, 0),
    ]
    assert metrics_df.filter("doc_id = 3").first().failures == build_rule_mask(
        ["too_short"]
    )


def test_policies_and_ablations_use_only_failure_bitmask(spark):
    bullets = "\n".join(f"-{word}" for word in generate_text(3).split())
    texts = [
        generate_text(1),
        generate_text(2).upper(),
        bullets,
        bullets.replace("\n", "...\n"),
    ]
    texts += ["WAY TOO SHORT", generate_text(4, 49), generate_text(5, 50)]
    failures_df = compute_quality_metrics(
        make_documents_df(spark, list(enumerate(texts)))
    ).select("doc_id", "failures")
    assert collect_sorted_tuples(
        apply_policy(failures_df).filter("kept"), "doc_id", "policy_version"
    ) == [(0, 2), (2, 2), (6, 2)]
    assert collect_sorted_tuples(
        apply_policy(failures_df, BASE_POLICY).filter("NOT kept"),
        "doc_id",
        "policy_version",
    ) == [(4, 1), (5, 1)]
    assert collect_sorted_tuples(compute_rule_ablations(failures_df)) == [
        ("bullet_list", 2, 1, 0, build_rule_mask(["cut_off_lines"])),
        (
            "cut_off_lines",
            1,
            1,
            build_rule_mask(["bullet_list"]),
            build_rule_mask(["bullet_list"]),
        ),
        ("shouting", 2, 1, 0, build_rule_mask(["too_short"])),
        ("too_short", 2, 1, 0, build_rule_mask(["shouting"])),
    ]


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(spark, sample_dir):
    filtered_df = apply_policy(
        compute_quality_metrics(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    ).filter(col("kept"))
    plan = get_physical_plan(filtered_df)
    assert plan.count("array_distinct") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_empty_table(spark):
    metrics_df = compute_quality_metrics(make_documents_df(spark, []))
    assert (
        apply_policy(metrics_df).collect()
        == compute_rule_ablations(metrics_df).collect()
        == []
    )
