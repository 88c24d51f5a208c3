"""Split labelled examples into sets, and evaluate, average and export stored fold predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions.expressions import columns
from comeback.modeling import splits
from comeback.modeling.examples import ID_AND_LABEL_COLUMNS, IS_LABELLED
from comeback.modeling.fold_scores import average_folds, labelled_scores
from comeback.modeling.metrics import exact_auc, sketched_auc
from comeback.modeling.splits import FOLDS, SEED
from comeback.operators.slicing import union_all
from comeback.sources.files import output_folder
from comeback.sources.score_file import read_scores, write_scores
from comeback.sources.tables import (
    FOLD_SCORES,
    read_examples,
    read_fold_scores,
    table_path,
)
from comeback.sources.versions import fingerprint, publish
from comeback.timeline import SNAPSHOT_USER

# Round means before comparing them, so floating-point summation order cannot break a tie.
ENSEMBLE_DECIMALS = 12


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_examples(spark, data_dir).filter(IS_LABELLED).select(*ID_AND_LABEL_COLUMNS)
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_scores(
        read_fold_scores(spark, data_dir), read_examples(spark, data_dir)
    )


def holdout_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Hold out a reproducible random 10% of the labelled examples for offline testing."""
    return splits.with_roles(_read_labels(spark, data_dir), "train", seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Assign the labelled examples to unshuffled folds, stratified by label."""
    labels_df = _read_labels(spark, data_dir)
    return labels_df.withColumn("fold", splits.stratified_fold(labels_df, folds))


def user_grouped_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Split into a holdout set and folds by user, keeping each user's snapshots in the same set."""
    return splits.split_by_user(_read_labels(spark, data_dir), folds, seed)


def auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of each fold model over all the labelled examples it scored."""
    return exact_auc(_read_labelled_scores(spark, data_dir), ["fold"])


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fold model's AUC per snapshot to within 0.001, without ranking the scores."""
    return sketched_auc(_read_labelled_scores(spark, data_dir), ["snapshot_id", "fold"])


def fold_auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fold models' AUCs and the AUC of their mean prediction, per snapshot."""
    scores_df = _read_labelled_scores(spark, data_dir)
    mean_prob = F.round(F.avg("probability"), ENSEMBLE_DECIMALS).alias("probability")
    # Treat the ensemble as a model with a null fold, so it is ranked in the same pass as the folds.
    all_scores_df = union_all(
        [scores_df, scores_df.groupBy(*SNAPSHOT_USER, "label").agg(mean_prob)]
    )
    fold_auc = "if(fold IS NOT NULL, auc, NULL)"
    agg_exprs = {
        "example_count": "max(if(fold IS NULL, positives + negatives, NULL))",
        "fold_count": f"count({fold_auc})",
        "mean_auc": f"avg({fold_auc})",
        "min_auc": f"min({fold_auc})",
        "max_auc": f"max({fold_auc})",
        "ensemble_auc": "max(if(fold IS NULL, auc, NULL))",
    }
    return (
        exact_auc(all_scores_df, ["snapshot_id", "fold"])
        .groupBy("snapshot_id")
        .agg(*columns(agg_exprs))
    )


def fold_mean_scores(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Pivot each example's predictions into one column per fold and add their mean."""
    return average_folds(read_fold_scores(spark, data_dir), folds)


def score_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
) -> DataFrame:
    """Export the latest snapshot's fold-averaged scores to a file and read it back."""
    scores_df = read_fold_scores(spark, data_dir)
    latest_df = scores_df.filter(
        F.col("snapshot_id") == scores_df.agg(F.max("snapshot_id")).scalar()
    )
    mean_scores_df = average_folds(latest_df, folds).filter("fold_count > 0")
    export_dir = publish(
        spark,
        f"{output_folder(spark, output_dir, 'export')}/scores",
        fingerprint(spark, [table_path(data_dir, FOLD_SCORES)], folds),
        lambda path: write_scores(
            mean_scores_df.withColumnRenamed("mean_prob", "probability"), path
        ),
    )
    return read_scores(spark, export_dir)
