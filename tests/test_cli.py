"""Tests for configuration files, the CLI and the shared workspace directory."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from platerun import workspace
from platerun.cli import BATCH_JOBS, main
from platerun.config import ConfigError, JobConfig, get_session_database
from platerun.outputs import Outputs
from platerun.schemas import DELIVERY_INDEX, DELIVERY_INFORMATION
from platerun.sources.topic import FileTopic, KafkaTopic
from tests.samples import publish_messages, make_messages, make_order_json, read_rows

EXAMPLES = Path(__file__).parents[1] / "examples"


@pytest.fixture
def config_file(config, awkward_tables, tmp_path):
    path = tmp_path / "job.toml"
    path.write_text(
        f'input_dir = "{awkward_tables}"\n'
        f'output_dir = "{config.output_dir}"\n'
        f'checkpoint_dir = "{config.checkpoint_dir}"\n'
        'consumer_group = "tests"\nerase_before = 2024-08-01\n'
        f'topic.path = "{config.topic.path}"\n'
    )
    return path


def test_example_configs_are_valid_and_document_actual_defaults(monkeypatch, tmp_path):
    assert isinstance(JobConfig.from_toml(EXAMPLES / "local.toml").topic, FileTopic)
    # Dummy passwords for testing.
    monkeypatch.setenv("PLATERUN_DATABASE_PASSWORD", "made-up-1")
    monkeypatch.setenv("PLATERUN_SEARCH_PASSWORD", "made-up-2")
    config = JobConfig.from_toml(EXAMPLES / "cluster.toml")
    assert isinstance(config.topic, KafkaTopic)
    assert (config.database.password, config.search.password) == (
        "made-up-1",
        "made-up-2",
    )
    assert "made-up" not in repr(config)
    assert config.trigger_seconds == 30

    defaults_file = tmp_path / "defaults.toml"
    defaults_file.write_text(
        re.sub(r"# (\w+ =)", r"\1", (EXAMPLES / "cluster.toml").read_text())
    )
    assert JobConfig.from_toml(defaults_file) == config


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("stritc = true", "stritc"),
        ("strict =", "job.toml"),
        (
            'database = {url = "jdbc:derby:x", password_env = "UNSET_VARIABLE"}',
            "UNSET_VARIABLE",
        ),
    ],
)
def test_invalid_config_reports_error(config_file, capsys, line, complaint):
    config_file.write_text(config_file.read_text() + line)
    assert main(["stream", "orders", "--config", str(config_file)]) == 1
    assert complaint in capsys.readouterr().err


def test_stream_and_all_batch_jobs_run_on_shared_outputs(
    spark, config, config_file, awkward_tables, capsys
):
    def run_cli(*command):
        assert main([*command, "--config", str(config_file)]) == 0

    publish_messages(config, make_messages([make_order_json(), make_order_json(tip=1)]))
    run_cli("batch", "load-history")
    run_cli("stream", "orders", "--drain")
    outputs = Outputs(spark, config)
    stored_count = len(read_rows(awkward_tables, "stored_deliveries"))
    assert outputs.read(DELIVERY_INFORMATION).count() == stored_count + 1

    for job in BATCH_JOBS:
        run_cli("batch", job)
    ids_with_date = (
        outputs.read(DELIVERY_INFORMATION)
        .dropna(subset="delivery_date")
        .select("delivery_id")
    )
    assert ids_with_date.subtract(
        outputs.read(DELIVERY_INDEX).select("doc_id")
    ).isEmpty()
    stdout = capsys.readouterr().out
    assert (
        "|delivery_information|" in stdout
        and f"{config.output_dir}/charge_per_day/" in stdout
    )


def test_plan_command_writes_to_new_directory(spark, awkward_tables, tmp_path):
    input_dir = str(awkward_tables)
    output_dir = str(tmp_path / "priced")
    assert (
        main(["plan", "price_orders", "--input-dir", input_dir, "--output", output_dir])
        == 0
    )
    assert spark.read.parquet(output_dir).count() == len(
        read_rows(awkward_tables, "order_requests")
    )


def test_parquet_only_job_rejects_database_table(spark, config_file, capsys):
    config_file.write_text(
        config_file.read_text() + 'database.url = "jdbc:derby:memory:unused"'
    )
    assert main(["batch", "load-history", "--config", str(config_file)]) == 1
    assert "delivery_information in Parquet" in capsys.readouterr().err


def test_materialize_writes_to_session_checkpoint_directory(spark):
    files = workspace.materialize(spark.range(1), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_local_fallbacks_are_disabled_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_folder(spark)
    with pytest.raises(ConfigError, match="executors can reach"):
        get_session_database(spark)
