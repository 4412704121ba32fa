from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from queuetally.sources.folder import Folder
from queuetally.sources.registry import AgentRegistry
from tests.rows import make_agents_df, values


def read_registry_lines(registry):
    return Path(registry.path).read_text().splitlines()


def test_read_strips_lines_and_overrides_defaults(spark, tmp_path):
    (tmp_path / "agents.txt").write_text(" bo \r\n\n ana\t\nAna\nbo")
    registry = AgentRegistry(
        spark, str(tmp_path / "agents.txt"), make_agents_df(spark, "default")
    )
    assert values(registry.read()) == [("Ana",), ("ana",), ("bo",), ("bo",)]


# The gzip file is deliberately corrupt.
@pytest.mark.parametrize(
    ("name", "content"),
    [("absent.txt", None), ("blank.txt", " \n\n"), ("broken.gz", "no gzip")],
)
def test_read_falls_back_to_defaults_with_warning(
    spark, tmp_path, caplog, name, content
):
    if content:
        (tmp_path / name).write_text(content)
    assert values(
        AgentRegistry(
            spark, str(tmp_path / name), make_agents_df(spark, "default")
        ).read()
    ) == [("default",)]
    assert "using the default agents" in caplog.text


def test_save_overwrites_file_in_code_point_order(spark, tmp_path, conf):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    (tmp_path / "agents.txt").write_text("old\n")
    agents = ["ñu", "bo", "Zoe", "😀", "～", "bo", "Ana"]
    AgentRegistry(spark, str(tmp_path / "agents.txt")).save(
        make_agents_df(spark, *agents)
    )
    reopened = AgentRegistry(spark, str(tmp_path / "agents.txt"))
    assert read_registry_lines(reopened) == sorted(agents)
    assert reopened.read().count() == len(agents)
    assert [file.read_text() for file in tmp_path.rglob("previous.txt")] == ["old\n"]


def test_save_writes_in_parallel_and_concatenates_part_files_in_order(
    spark, tmp_path, conf
):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    conf("spark.sql.files.maxRecordsPerFile", "100")
    registry = AgentRegistry(spark, str(tmp_path / "agents.txt"))
    registry.save(spark.range(2000).selectExpr("string(id) AS agent"))
    assert read_registry_lines(registry) == sorted(map(str, range(2000)))
    assert (
        len(
            {part_file.name.split("-")[1] for part_file in tmp_path.rglob("part-*.txt")}
        )
        > 1
    )


def test_manual_edit_is_visible_only_to_subsequent_reads(spark, tmp_path):
    registry = AgentRegistry(spark, str(tmp_path / "agents.txt"))
    registry.save(make_agents_df(spark, "ana"))
    snapshot_df = registry.read()
    (tmp_path / "agents.txt").write_text("added by hand\nana\n")
    assert (values(snapshot_df), values(registry.read())) == (
        [("ana",)],
        [("added by hand",), ("ana",)],
    )


def test_rename_over_replaces_existing_file(spark, tmp_path):
    for name in ("draft", "agents.txt"):
        (tmp_path / name).write_text(name)
    Folder(spark, str(tmp_path)).rename_over("draft", str(tmp_path / "agents.txt"))
    assert (tmp_path / "agents.txt").read_text() == "draft"


def test_rejects_directory_as_registry_path(spark, tmp_path):
    with pytest.raises(ValueError, match="text file"):
        AgentRegistry(spark, str(tmp_path))


@pytest.mark.parametrize(("keep_padding", "remembered"), [(False, "bo"), (True, "bo ")])
def test_saved_id_padding_survives_restart_only_with_keep_padding(
    spark, tmp_path, keep_padding, remembered
):
    (tmp_path / "agents.txt").write_text(" ana \n")
    registry = AgentRegistry(
        spark, str(tmp_path / "agents.txt"), keep_padding=keep_padding
    )
    registry.save(registry.read().union(make_agents_df(spark, "bo ")))
    assert values(registry.read()) == [("ana",), ("bo ",)]
    assert values(
        AgentRegistry(spark, registry.path, keep_padding=keep_padding).read()
    ) == [("ana",), (remembered,)]


def test_failed_save_raises_and_preserves_existing_registry(spark, tmp_path):
    registry = AgentRegistry(spark, str(tmp_path / "registry"))
    registry.save(make_agents_df(spark, "ana"))
    with pytest.raises(PySparkException):
        registry.save(registry.read().withColumn("agent", expr("string(int(agent))")))
    assert read_registry_lines(registry) == ["ana"]
