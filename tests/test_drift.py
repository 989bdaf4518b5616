"""Test that the drift report stays exact when the data is split across many small partitions."""

from pyspark.sql.functions import spark_partition_id

from tests.support import bar, make_message, settings, to_sorted_tuples, write_data_dir
from tickloom.plans.drift import feature_drift_report
from tickloom.session import SMALL_TASK_BYTES_CONF
from tickloom.sources.tables import BAR_HISTORY, BAR_MESSAGES
from tickloom.storage import Location


def test_partition_count_scales_with_input_size(spark, tmp_path):
    row_keys = [(n, n % 4, f"S{n // 4}") for n in range(800)]
    tables = {
        "bar_history": [
            bar(n, minute, 10.0 + minute, symbol) for n, minute, symbol in row_keys
        ],
        "bar_messages": [
            make_message(n, minute, 12.0 + minute, symbol)
            for n, minute, symbol in row_keys
        ],
    }
    data_dir = write_data_dir(tmp_path, tables)
    input_bytes = sum(
        Location(spark, table.path(data_dir)).size()
        for table in (BAR_HISTORY, BAR_MESSAGES)
    )
    with settings(spark, {SMALL_TASK_BYTES_CONF: str(input_bytes // 30)}):
        report = feature_drift_report(spark, data_dir).withColumn(
            "task", spark_partition_id()
        )
        rows = to_sorted_tuples(
            report, "n_history", "n_live", "distance", "n_outside", "task"
        )

    assert [row[:4] for row in rows] == [(4, 4, 0.0, 0)] * 200 + [(4, 4, 0.5, 2)] * 800
    partition_ids = [row[4] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 15
