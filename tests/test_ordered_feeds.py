"""Order-dependent jobs give the same result for any batch size and reject out-of-order input."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force as plain
from tests.support import (
    at,
    bar,
    append_parquet_file,
    make_df,
    make_message,
    settings,
    to_sorted_tuples,
)
from tickloom.session import BATCH_BYTES_CONF
from tickloom.sources.feeds import Folder
from tickloom.sources.tables import ALERT_RULES, BAR_HISTORY, BAR_MESSAGES
from tickloom.streaming import alerts, model_updates, revisions
from tickloom.streaming.runner import await_termination

RULE = {
    "rule_id": 1,
    "symbol": "A",
    "side": "above",
    "threshold": 1.0,
    "valid_from": at(0),
}


@pytest.fixture
def follow(spark, paths):
    """Write files with decreasing modification times and run a job at the minimum batch size."""
    feed, target, checkpoint = paths("feed", "target", "checkpoint")

    def run(start_job, table, *files):
        for days_old, rows in enumerate(files):
            append_parquet_file(feed, table, rows, days_old)
        with settings(spark, {BATCH_BYTES_CONF: "1"}):
            await_termination(
                start_job(spark, Folder(feed, table), target, checkpoint, None)
            )
        return target

    return run


@pytest.mark.parametrize("job", ["repeats", "alerts"])
def test_keeps_lowest_message_id_and_rejects_out_of_order_input(spark, follow, job):
    start_job = revisions.start_dropping_repeats
    get_table = revisions.first_occurrences_table
    if job == "alerts":
        start_job = partial(
            alerts.start_alerts, rules=make_df(spark, ALERT_RULES, [RULE])
        )
        get_table = alerts.alerts_table
    target = follow(
        start_job,
        BAR_MESSAGES,
        [make_message(2, 0)],
        [make_message(3, 0)],
        [make_message(4, 0)],
    )
    assert to_sorted_tuples(get_table(spark, target).read(), "msg_id") == [(2,)]
    with pytest.raises(StreamingQueryException, match="out of order"):
        follow(start_job, BAR_MESSAGES, [make_message(1, 0)])


def test_refit_on_day_split_across_files_matches_batch_fit(spark, follow):
    bars = [bar(n, n, 10.0 + n * n % 7) for n in range(1, 31)]
    target = follow(
        model_updates.start_refitting, BAR_HISTORY, bars[::3], bars[1::3], bars[2::3]
    )
    expected = plain.least_squares(plain.labelled_by_symbol(bars)["A"])
    fitted = model_updates.refitted_model_table(spark, target).read().first()
    assert {name: fitted[name] for name in expected} == pytest.approx(expected)
    with pytest.raises(StreamingQueryException, match="out of order"):
        follow(model_updates.start_refitting, BAR_HISTORY, [bar(99, 0)])
