"""Soft-voting ensembles over the saved probabilities of a study's models. See ``run_reports`` for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tepalkit.functions.numeric import element_or_null
from tepalkit.operators.joins import lookup_join
from tepalkit.operators.metrics import TIE_DECIMALS, filter_test_rows
from tepalkit.operators.run_reports import get_latest_finished_runs


def soft_votes(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Predict the class with the highest mean probability for each study and TEST sample.

    Ties go to the class name that sorts first. The ensemble members are the latest finished run of each model. A member
    votes only if it has a probability between 0 and 1 for each of its classes. ``species`` is the first non-null label
    among the voters, and ``members`` lists their individual predictions.
    """
    run_metadata_df = runs_df.select(
        "study_id", "model", "run_id", "finished_at", "classes"
    )
    members_df = get_latest_finished_runs(run_metadata_df, ["study_id", "model"])
    valid_df = filter_test_rows(results_df).filter(
        F.forall("probability", lambda p: p.between(0, 1))
    )
    valid_df = valid_df.select(
        "run_id", "sample_id", "label", "prediction", "probability"
    )
    vote = F.struct(
        "run_id",
        "model",
        element_or_null("classes", "label").alias("species"),
        element_or_null("classes", "prediction").alias("answer"),
        F.arrays_zip("classes", "probability")
        .cast("array<struct<name string, share double>>")
        .alias("shares"),
    )
    # A sample has at most one distinct vote per model.
    samples_df = (
        lookup_join(valid_df, members_df.drop("finished_at"), ["run_id"])
        .filter("size(probability) = size(classes)")
        .groupBy("study_id", "sample_id")
        .agg(F.sort_array(F.collect_set(vote)).alias("votes"))
        .withColumn("shares", F.flatten("votes.shares"))
    )
    score_sql = "aggregate(shares, 0D, (total, one) -> total + if(one.name = name, one.share, 0D)) / size(votes)"
    rank_sql = f"named_struct('rank', -round({score_sql}, {TIE_DECIMALS}), 'name', name, 'score', {score_sql})"
    top_class = F.expr(
        f"array_min(transform(array_compact(array_distinct(shares.name)), name -> {rank_sql}))"
    )
    predictions_df = samples_df.withColumn("winner", top_class)
    return predictions_df.filter(
        "exists(shares, one -> one.name IS NOT NULL)"
    ).selectExpr(
        "study_id",
        "sample_id",
        "bigint(size(votes)) AS voters",
        "get(array_compact(votes.species), 0) AS species",
        "winner.name AS predicted_species",
        "winner.score AS confidence",
        "transform(votes, vote -> struct(vote.run_id, vote.model, vote.answer)) AS members",
    )


def member_accuracies(predictions_df: DataFrame) -> DataFrame:
    """Compare each ``soft_votes`` member's accuracy with the ensemble's on the labelled samples it voted on."""
    labelled_df = predictions_df.filter("species IS NOT NULL")
    votes_df = labelled_df.select(
        "study_id", "species", "predicted_species", F.inline("members")
    )
    return votes_df.groupBy("study_id", "model", "run_id").agg(
        F.count("*").alias("samples"),
        F.expr("avg(double(answer <=> species)) AS accuracy"),
        F.expr("avg(double(predicted_species = species)) AS ensemble_accuracy"),
    )
