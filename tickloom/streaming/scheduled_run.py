"""Schedulable end-to-end pipeline: publish, train, then score."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.training import train_pooled_model
from tickloom.sources.feeds import Feed, Folder
from tickloom.sources.tables import BAR_HISTORY, VENDOR_POLLS
from tickloom.storage import Location, scratch_folder
from tickloom.streaming.publishing import start_publishing
from tickloom.streaming.runner import await_termination
from tickloom.streaming.scoring import start_scoring, store_table


def run_all(
    spark: SparkSession,
    polls_path: str,
    history_path: str,
    work_dir: str,
    feed: Feed | None = None,
) -> DataFrame:
    """Publish new polls, retrain the pooled model, score the new messages and return the store.

    `work_dir` contains the `incomplete` polls, the `model`, the `store`, its `rejects`, the
    `checkpoints` and, unless `feed` is provided, the `topic`. If a stage fails, downstream stages
    do not run, and a rerun resumes each stage from where it stopped.
    """
    missing_paths = [
        path
        for path in (polls_path, history_path)
        if not Location(spark, path).exists()
    ]
    if missing_paths:
        raise FileNotFoundError(f"missing input: {', '.join(missing_paths)}")
    polls = Folder(polls_path, VENDOR_POLLS)
    topic = feed or Folder(f"{work_dir}/topic")
    model_path = f"{work_dir}/model"
    store_path = f"{work_dir}/store"
    checkpoint_dir = f"{work_dir}/checkpoints"
    topic.create(spark)

    await_termination(
        start_publishing(
            spark,
            polls,
            topic,
            f"{work_dir}/incomplete",
            f"{checkpoint_dir}/publish",
            None,
        )
    )
    if train_pooled_model(spark, history_path, model_path).isEmpty():
        raise ValueError(f"the history at {history_path} has no rows to train on")
    await_termination(
        start_scoring(
            spark,
            topic,
            model_path,
            store_path,
            f"{work_dir}/rejects",
            f"{checkpoint_dir}/score",
            None,
        )
    )
    return store_table(spark, store_path).read()


def publish_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once over all vendor polls and return the predictions."""
    predictions = run_all(
        spark,
        VENDOR_POLLS.path(data_dir),
        BAR_HISTORY.path(data_dir),
        scratch_folder(spark, "run"),
    )
    return predictions.selectExpr(
        "pred_id AS poll_id", "symbol", "ts", "close", "predicted_price"
    )
