"""Test model accuracy on held-out rows and behaviour on edge cases. The notices here are synthetic."""

import math
import os
from collections import Counter
from statistics import fmean

import pandas as pd
import pytest

from porchlight.plans.models import queries as models
from porchlight.plans.models.matches import score_addresses
from porchlight.plans.models.phases import predict_phases
from porchlight.plans.models.templates import assign_templates
from porchlight.schemas import MASTER_ADDRESSES_SCHEMA, BOOLEAN, build_schema
from porchlight.sources.dataset import Dataset
from tests.support import address, frame, read_table, run_sql, values


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_phase_accuracy_on_held_out_notices(spark, folder):
    predictions = models.notice_phase_classifier(spark, folder).collect()
    labels = [
        row
        for row in read_table(folder, "message_labels")
        if row["phase"] is None or row["label_id"] % 5 == 0
    ]
    current_statuses = [
        row
        for row in run_sql(folder, "classify_status").to_pylist()
        if row["outcome"] == "ok"
    ]
    expected = [("label", str(row["label_id"]), row["phase"]) for row in labels]
    expected += [("premise", row["premise_id"], None) for row in current_statuses]
    assert Counter(row[:3] for row in predictions) == Counter(expected)
    assert all(0 <= row.confidence <= 1 for row in predictions)
    accuracy = fmean(
        row.predicted_phase == row.known_phase for row in predictions if row.known_phase
    )
    assert accuracy >= 0.9


def test_city_accuracy_on_held_out_addresses(spark, folder):
    predictions = models.missing_city_inference(spark, folder).collect()
    assert all(
        row.predicted_city and (row.known_city is None or row.address_id % 5 == 0)
        for row in predictions
    )
    accuracy = fmean(
        row.predicted_city == row.known_city for row in predictions if row.known_city
    )
    assert accuracy >= 0.9


def test_scores_rank_matched_addresses_first(spark, folder):
    scores_pdf = models.match_likelihood_model(spark, folder).toPandas()
    progress = run_sql(folder, "match_progress").to_pylist()
    labels = {
        row["address_id"]: row["city_matched"]
        for row in progress
        if row["address_id"] % 5 == 0
    }
    assert sorted(zip(scores_pdf.address_id, scores_pdf.matched)) == sorted(
        labels.items()
    )
    assert scores_pdf.score.between(0, 1).all()
    assert area_under_roc(scores_pdf.score, scores_pdf.matched) >= 0.8


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_duration_model_beats_mean_baseline_on_held_out_outages(spark, folder):
    outage_hours = {
        (row["premise_id"], row["spell"]): row["hours"]
        for row in run_sql(folder, "outage_spells").to_pylist()
    }
    predictions = models.outage_duration_model(spark, folder).collect()
    assert all(
        outage_hours.pop(row[:2]) == row.hours and 0 <= row.predicted_hours < math.inf
        for row in predictions
    )
    training_mean = fmean(outage_hours.values())
    ended_outages = [row for row in predictions if row.hours is not None]
    model_rmse = math.sqrt(
        fmean((row.predicted_hours - row.hours) ** 2 for row in ended_outages)
    )
    baseline_rmse = math.sqrt(
        fmean((training_mean - row.hours) ** 2 for row in ended_outages)
    )
    assert model_rmse <= 0.9 * baseline_rmse


def test_small_template_set_covers_all_notices(spark, folder):
    templates = models.notice_template_discovery(spark, folder).collect()
    notices = [row for row in templates if row.kind == "notice"]
    messages = run_sql(folder, "parse_messages")["message"]
    assert (
        sum(row.occurrences for row in notices) == len(messages) - messages.null_count
    )
    assert 10 <= len(templates) <= 40
    assert all(
        "<reference>" in row.template for row in notices if "Ref N" in row.example
    )
    additions = {row.template for row in templates if row.kind == "addition"}
    assert {"Dear customer,", "Keep fridge doors shut."} <= additions


def test_templates_group_notices_of_same_phase(spark, folder):
    labelled_df = Dataset(spark, folder).table("message_labels").dropna()
    pair_counts = values(
        labelled_df.join(assign_templates(labelled_df), "message"), "template", "phase"
    )
    majority_counts = {
        template: count for (template, _), count in reversed(pair_counts.most_common())
    }
    assert sum(majority_counts.values()) >= 0.94 * pair_counts.total()
    assert sum(sorted(majority_counts.values())[-25:]) >= 0.85 * pair_counts.total()


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (models.notice_phase_classifier, "predicted_phase"),
        (models.missing_city_inference, "predicted_city"),
        (models.match_likelihood_model, "score"),
        (models.outage_duration_model, "predicted_hours"),
        (models.notice_template_assignment, "template"),
    ],
)
def test_edge_case_rows_have_non_null_predictions(spark, awkward_dir, query, column):
    predictions = query(spark, awkward_dir).toPandas()[column]
    assert len(predictions) and predictions.notna().all()


def test_model_trained_on_single_class_predicts_that_class(spark):
    examples_df = frame(spark, [("Power is off", "off")], "text string, phase string")
    assert values(predict_phases(examples_df, examples_df), "predicted_phase") == {
        ("off",): 1
    }
    for matched in (False, True):
        df = frame(
            spark,
            [address(i, matched=matched) for i in range(3)],
            build_schema(MASTER_ADDRESSES_SCHEMA, matched=BOOLEAN),
        )
        assert values(score_addresses(df, df), "score") == {(float(matched),): 3}


def test_templates_preserve_all_clauses_and_separate_additions(spark):
    templates_by_body = {
        "Power is off in Alder until 10:00. Ref N123.": "Power is off in <place> until <time>. Ref <reference>.",
        "Power is back in St. Peña Cove since 9:30\xa0on 12/10.": "Power is back in <place> since <time> on <date>.",
        "Crews are out near O'Birch.": "Crews are out near <place>.",
    }
    additions = ("Dear customer,", "Keep fridge doors shut.")
    expected = {
        **{body: (template, ()) for body, template in templates_by_body.items()},
        **{
            f"{additions[0]} {body}": (template, additions[:1])
            for body, template in templates_by_body.items()
        },
        **{
            f"{additions[0]} {body} {additions[1]} {additions[1]}": (
                template,
                additions,
            )
            for body, template in templates_by_body.items()
        },
        "Power is off. Next update at 10:00.": (
            "Power is off. Next update at <time>.",
            (),
        ),
        "Power has been restored. Next update at 11:00.": (
            "Power has been restored. Next update at <time>.",
            (),
        ),
        "The shutoff is cancelled. Next update at 12:00.": (
            "The shutoff is cancelled. Next update at <time>.",
            (),
        ),
        "Next update at 13:00.": ("Next update at <time>.", ()),
        "Call 555 for help": ("Call <number> for help", ()),
        **{
            f"Crews wait for {word}": ("Crews wait for <*>", ())
            for word in ("dawn", "calm", "parts", "fuel", "help")
        },
    }
    assignments = assign_templates(
        frame(spark, list(zip([*expected, *expected, None])), "message string")
    ).collect()
    assert {
        row.message: (row.template, tuple(row.additions)) for row in assignments
    } == expected
    assert [row.occurrences for row in assignments] == [2] * len(expected)
