"""Schedulable maintenance pipeline for the prediction store: score, migrate, compact, then rescore."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tickloom.models.scoring import load_scorer
from tickloom.operators.cleaning import nullify_non_finite, with_parsed_time
from tickloom.operators.skew import apply_with_shared_shuffle
from tickloom.schemas import BAR_KEY, BAR_VALUES, LONG, STRING
from tickloom.sources.feeds import Feed, Folder
from tickloom.sources.outputs import save_by_day, save_table
from tickloom.sources.tables import BAR_MESSAGES, PREDICTIONS, SAVED_MODELS, read_store
from tickloom.storage import scratch_folder
from tickloom.streaming.runner import await_termination
from tickloom.streaming.scoring import start_scoring, store_table

_VERSION_COLUMNS = (*BAR_KEY, "pred_id", *BAR_VALUES)


def maintain_store(
    spark: SparkSession,
    source: Feed,
    models_path: str,
    store_path: str,
    target: str,
    work_dir: str,
) -> DataFrame:
    """Overwrite `target` with the deduplicated, rescored bars from the store and the feed.

    The source store is never modified, and the target changes only if every stage succeeds. The
    target is partitioned by UTC day and can be the next run's source store. `work_dir` contains the
    `scored` messages, their `rejects` and `checkpoint`, and the stored rows with `invalid_times`.
    """
    if target.rstrip("/") == store_path.rstrip("/"):
        raise ValueError("the target must differ from the source store")
    stored = with_parsed_time(
        read_store(spark, store_path, origin=STRING, n_versions=LONG)
    )
    output_paths = [
        f"{work_dir}/{name}" for name in ("scored", "rejects", "checkpoint")
    ]
    await_termination(
        start_scoring(spark, source, models_path, *output_paths, every=None)
    )
    save_table(
        stored.filter("ts IS NULL").drop("ts", "day"), f"{work_dir}/invalid_times"
    )
    versions = migrate_versions(stored, store_table(spark, output_paths[0]).read())
    bars = apply_with_shared_shuffle(versions, ["symbol"], newest_versions)
    return save_by_day(load_scorer(spark, models_path)(bars), target)


def migrate_versions(stored: DataFrame, scored: DataFrame) -> DataFrame:
    """Union scored messages with stored rows that have a valid `ts`, adding `origin` and `n_versions`.

    If the store has been maintained before, rows appended since then are also marked as live, and
    messages that were already ingested are skipped to avoid double counting.
    """
    if "origin" in stored.columns:
        stored = stored.fillna({"origin": "live"})
        max_pred_id = F.max("pred_id").alias("taken_in")
        last_ingested_ids = (
            stored.filter("origin = 'live'").groupBy(*BAR_KEY).agg(max_pred_id)
        )
        scored = scored.join(last_ingested_ids, list(BAR_KEY), "left")
        scored = scored.filter("taken_in IS NULL OR pred_id > taken_in")
    else:
        stored = stored.withColumn("origin", lit("stored"))
    n_versions_expr = (
        "coalesce(n_versions, 1)" if "n_versions" in stored.columns else "1L"
    )
    stored_versions = stored.dropna(subset="ts").selectExpr(
        *_VERSION_COLUMNS, "origin", f"{n_versions_expr} AS n_versions"
    )
    return nullify_non_finite(
        stored_versions.union(scored.selectExpr(*_VERSION_COLUMNS, "'live'", "1L"))
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each bar, preferring live messages over stored rows."""
    latest_version_expr = f"max_by(struct(pred_id, {', '.join(BAR_VALUES)}, origin), (origin = 'live', pred_id))"
    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            expr(f"{latest_version_expr} AS newest"),
            expr("sum(n_versions) AS n_versions"),
        )
        .select(*BAR_KEY, "newest.*", "n_versions")
    )


def maintain_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run store maintenance and return one rescored row per stored or newly received bar."""
    work_dir = scratch_folder(spark, "upkeep")
    source = Folder.recorded(BAR_MESSAGES, data_dir)
    input_paths = SAVED_MODELS.path(data_dir), PREDICTIONS.path(data_dir)
    store = maintain_store(spark, source, *input_paths, f"{work_dir}/store", work_dir)
    return store.select(
        *BAR_KEY, "day", *BAR_VALUES, "predicted_price", "origin", "n_versions"
    )
