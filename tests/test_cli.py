import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, connect_duckdb, sample_dir
from tickloom.catalog import expected_sql
from tickloom.cli import main
from tickloom.sources.outputs import resolve_current_path


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands `{data}` to the sample data dir and `{out}` to a temp dir."""

    def run_command(command, *extra_args):
        args = [
            arg.format(data=sample_dir("sf0.001"), out=tmp_path)
            for arg in command.split()
        ]
        main([*args, *extra_args])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_polls_to_dashboard(run):
    run(
        "publish --polls {data}/vendor_polls.parquet --target {out}/topic"
        " --incomplete {out}/incomplete --checkpoint {out}/published --once"
    )
    assert "test_r2" in run(
        "train --history {data}/bar_history.parquet --model {out}/model"
    )
    run(
        "score --source {out}/topic --models {out}/model --store {out}/store"
        " --rejects {out}/rejects --checkpoint {out}/scored --once"
    )
    assert "ZQX1" in run(
        "--rows 99 candles --store {out}/store --time-frame", "1 Minute"
    )
    assert "Latest Close: " in run("insight --store {out}/store")
    unscored_count_sql = (
        "SELECT count(ts) - count(predicted_price) AS n FROM predictions"
    )
    assert "|0  |" in run("sql --store {out}/store", unscored_count_sql)


def test_named_query_output_ignores_display_row_limit(run, spark, tmp_path):
    run("--rows 1 --output {out}/sample query sample_bars --data {data}")
    assert (
        spark.read.parquet(
            resolve_current_path(spark, str(tmp_path / "sample"))
        ).count()
        == 200
    )


def test_backfill_previews_messages_on_console(run):
    output = run("backfill --history {data}/bar_history.parquet --target console")
    assert output.count('{"timestamp":"2025-') == 20


def test_ask_answers_single_question(run):
    store_option = "--store {data}/predictions.parquet"
    sql_output = run(
        f"sql {store_option}", "SELECT max(high) FROM predictions WHERE high < 1e300"
    )
    answer = run(f"ask {store_option}", "What is the highest high?")
    assert sql_output.splitlines()[3].strip("|") in answer


@pytest.mark.parametrize(
    "command",
    [
        "build-bars --ticks {data}/ticks.parquet --minutes 5",
        "migrate --store {data}/predictions.parquet",
        "compact --store {data}/predictions.parquet",
        "rescore --store {data}/predictions.parquet --models {data}/saved_models.parquet",
        "follow chart --source {data}/predictions.parquet",
        "follow sessions --source {data}/bar_messages.parquet",
        "alerts --source {data}/bar_messages.parquet --rules {data}/alert_rules.parquet",
        "outcomes --source {data}/bar_messages.parquet --models {data}/saved_models.parquet",
        "merge-history --source {data}/bar_messages.parquet --history {data}/bar_history.parquet",
    ],
    ids=lambda command: command.split(" --")[0],
)
def test_write_commands_populate_target(run, tmp_path, command):
    stream_options = (
        " --checkpoint {out}/checkpoint --once" if "--source" in command else ""
    )
    run(command + " --target {out}/target" + stream_options)
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")) > 0
    )


def test_upserted_table_can_be_read_back(run, spark, tmp_path):
    run(
        "follow daily-candles --source {data}/bar_messages.parquet --target {out}/days"
        " --checkpoint {out}/checkpoint --once"
    )
    run("--output {out}/copy read daily-candles --target {out}/days")
    expected = connect_duckdb(sample_dir("sf0.001")).sql(
        expected_sql()["stream_daily_candles"]
    )
    assert_same_rows(
        spark.read.parquet(resolve_current_path(spark, str(tmp_path / "copy"))),
        expected,
    )


def test_maintenance_commands_can_be_chained(run):
    history_option = "--history {data}/bar_history.parquet"
    models_option = "--models {out}/models"
    run(f"train --kind by-symbol {history_option} --model {{out}}/models")
    assert "latest_close" in run(
        f"watch {models_option} --polls {{data}}/vendor_polls.parquet --refresh 0"
        " --feed {out}/topic --store {out}/store --rejects {out}/rejects"
        " --incomplete {out}/incomplete --checkpoint {out}/watched"
    )
    assert "2025-" in run(
        f"repair {history_option} {models_option}"
        " --feed {out}/resent --store {out}/store --rejects {out}/rejects --checkpoint {out}/sent"
    )
    run(
        f"replay-quarantine {models_option}"
        " --quarantine {out}/rejects --store {out}/store --kept {out}/kept"
    )
    assert "ZQX1" in run(
        f"retrain {history_option} {models_option} --source {{out}}/topic --work {{out}}/refit"
    )
    assert "n_versions" in run(
        f"maintain {models_option} --source {{data}}/bar_messages.parquet"
        " --store {out}/store --target {out}/tidy --work {out}/upkeep"
    )
    assert run("insight --store {out}/tidy --symbol ZQX1").count("Latest Close") == 1
