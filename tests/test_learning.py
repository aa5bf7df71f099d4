"""Tests for model holdout accuracy and edge-case handling. All people and typos are synthetic."""

import math
import random
import re
from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from rosterlake.learning.leavers import score_leaver_risk
from rosterlake.learning.matching import match_people
from rosterlake.plans import learning
from rosterlake.plans.audit_sql import BUILD_SUMMARIES
from rosterlake.plans.common_sql import DAILY_BATCHES
from rosterlake.sources.literals import inline_rows
from tests.awkward import write_inputs
from tests.support import (
    collect_sorted_rows,
    run_sql,
    get_sample_data_dir,
    watching_writes,
)


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


def run_job_to_pandas(job, spark, data_dir: str) -> pd.DataFrame:
    result_df = job(spark, data_dir)
    return pd.DataFrame(result_df.collect(), columns=result_df.columns)


def median_relative_error(predicted: pd.Series, actual: pd.Series) -> float:
    return ((predicted - actual).abs() / actual).median()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    mean_rank = scores.rank(na_option="top")[labels].mean()
    return (mean_rank - (labels.sum() + 1) / 2) / (~labels).sum()


def test_salary_model_beats_per_title_median_baseline(spark):
    data_dir = get_sample_data_dir("sf0.01")
    assignments_pdf = run_sql_to_pandas(
        "FROM job_assignments WHERE salary > 0", data_dir
    )
    train_pdf = assignments_pdf[assignments_pdf.start_date < date(2021, 1, 1)]
    holdout_pdf = run_job_to_pandas(
        learning.salary_outlier_model, spark, data_dir
    ).merge(assignments_pdf)
    medians = holdout_pdf.job_title_id.map(
        train_pdf.groupby("job_title_id").salary.median()
    )
    assert len(holdout_pdf) == len(assignments_pdf) - len(train_pdf)
    baseline_error = median_relative_error(
        medians.fillna(train_pdf.salary.median()), holdout_pdf.salary
    )
    assert (
        median_relative_error(holdout_pdf.expected_salary, holdout_pdf.salary)
        < 0.75 * baseline_error
    )


def test_salary_unit_errors_are_flagged_and_do_not_affect_training(spark, tmp_path):
    salaries = [50_000] * 9 + [5_000_000, 4_000] + [50_000, 5_000_000, 4_000, None]
    start_dates = [date(2020, 1, 1)] * 11 + [date(2021, 1, 1)] * 4
    rows = [
        (n, n, 1, 1, None, *pair, None)
        for n, pair in enumerate(zip(salaries, start_dates))
    ]
    scored_pdf = run_job_to_pandas(
        learning.salary_outlier_model,
        spark,
        write_inputs(tmp_path, job_assignments=rows),
    )
    assert list(scored_pdf.expected_salary) == [pytest.approx(50_000)] * 4
    assert list(scored_pdf.sort_values("assignment_id").is_outlier) == [
        False,
        True,
        True,
        False,
    ]


def test_duration_model_beats_per_model_median_baseline(spark):
    data_dir = get_sample_data_dir("sf0.1")
    train_pdf = run_sql_to_pandas(
        f"""FROM ({BUILD_SUMMARIES})
            WHERE attempts = 1 AND status = 'SUCCESS' AND started_at < '2022-08-01'""",
        data_dir,
    )
    holdout_pdf = run_job_to_pandas(learning.run_duration_model, spark, data_dir)
    medians = holdout_pdf.model_name.map(
        train_pdf.groupby("model_name").duration_ms.median()
    )
    baseline_error = median_relative_error(medians, holdout_pdf.duration_ms)
    assert (
        median_relative_error(holdout_pdf.expected_ms, holdout_pdf.duration_ms)
        < 0.5 * baseline_error
    )
    assert holdout_pdf.is_slow.equals(
        holdout_pdf.duration_ms > 3 * holdout_pdf.expected_ms
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (learning.salary_outlier_model, "expected_salary"),
        (learning.leaver_risk_model, "risk"),
        (learning.duplicate_person_matching, "score"),
    ],
)
def test_models_return_finite_positive_values_on_edge_cases(
    spark, awkward_data, job, column
):
    values = run_job_to_pandas(job, spark, awkward_data)[column]
    assert len(values) and all(0 < value < math.inf for value in values)


@pytest.mark.parametrize(
    "job", [learning.leaver_risk_model, learning.duplicate_person_matching]
)
def test_models_handle_empty_tables(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []


def build(
    invocation_id: str, model_name: str, started_at: datetime, duration_seconds: int
) -> list[tuple]:
    ended_at = started_at + timedelta(seconds=duration_seconds)
    return [
        (
            invocation_id,
            "MODEL_START",
            model_name,
            "live",
            started_at,
            None,
            None,
            None,
            started_at,
        ),
        (
            invocation_id,
            "MODEL_END",
            model_name,
            "live",
            ended_at,
            None,
            -1,
            None,
            started_at,
        ),
    ]


def test_models_predict_null_and_flag_nothing_without_training_data(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        job_assignments=[(1, 1, None, None, None, 7, date(2022, 1, 1), None)],
        audit_events=build("a", "fact", datetime(2022, 8, 1), 9),
    )
    assert learning.salary_outlier_model(spark, data_dir).first()[-2:] == (None, False)
    assert learning.run_duration_model(spark, data_dir).first()[-2:] == (None, False)


def test_unseen_model_name_falls_back_to_global_duration_estimate(spark, tmp_path):
    events = build("a", "fact", datetime(2022, 7, 1), 2) + build(
        "b", "new", datetime(2022, 8, 1), 9
    )
    scored_df = learning.run_duration_model(
        spark, write_inputs(tmp_path, audit_events=events)
    )
    assert scored_df.first()[-3:] == (9_000, 2_000, True)


def test_leaver_risk_is_calibrated_and_matches_hire_date_baseline_auc(spark):
    data_dir = get_sample_data_dir("sf0.1")
    employees_pdf = run_sql_to_pandas(
        f"""SELECT employee_id, hire_date FROM {DAILY_BATCHES}
            WHERE extract_date = '2022-09-01' AND employee_id NOTNULL""",
        data_dir,
    )
    scored_pdf = run_job_to_pandas(learning.leaver_risk_model, spark, data_dir).merge(
        employees_pdf
    )
    assert len(scored_pdf) == len(employees_pdf)
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.has_left.mean(), abs=0.005
    )
    baseline_auc = roc_auc(scored_pdf.hire_date, scored_pdf.has_left)
    assert roc_auc(scored_pdf.risk, scored_pdf.has_left) > baseline_auc - 0.01


def test_employee_label_does_not_leak_into_own_risk_score(frame):
    def compute_risks(first_has_left: bool) -> dict[int, float]:
        labels = [first_has_left] + [n % 3 == 0 for n in range(1, 30)]
        rows = [
            (n, has_left, date(1990 + n, 1, 1), None, None)
            for n, has_left in enumerate(labels)
        ]
        schema = "employee_id long, has_left boolean, hire_date date, date_of_birth date, record_date date"
        scored_df = score_leaver_risk(frame(rows, schema), date(2022, 9, 1))
        return {row.employee_id: row.risk for row in scored_df.collect()}

    risks_if_left = compute_risks(True)
    risks_if_stayed = compute_risks(False)
    assert risks_if_left[0] == pytest.approx(risks_if_stayed[0])
    assert risks_if_left != pytest.approx(risks_if_stayed)


def test_matching_finds_injected_duplicates_with_high_precision_and_recall(any_spark):
    rng = random.Random(2)

    def generate_name() -> str:
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)
        ).title()

    def generate_dob() -> str:
        return f"{rng.randint(10, 28)}-0{rng.randint(1, 9)}-{rng.randint(1950, 1999)}"

    typo_fns = [
        lambda first, last, dob: (f" {first.upper()}", last.replace("e", "é"), dob),
        lambda first, last, dob: (first[1:], last, dob),
        lambda first, last, dob: (first, last + "x", dob),
        lambda first, last, dob: (first, last[:2] + last[3] + last[2] + last[4:], dob),
        lambda first, last, dob: (first, last, "0" + dob[1:]),
    ]
    first_names = [generate_name() for _ in range(150)]
    last_names = [generate_name() for _ in range(150)]
    people = [
        (rng.choice(first_names), rng.choice(last_names), generate_dob())
        for _ in range(600)
    ]
    people[2] = ("Ada", "Long" * 500, generate_dob())
    rows = [(n, *person) for n, person in enumerate(people)] * 3
    rows += [(n, *typo_fns[n % 5](*people[n])) for n in range(200, 400)]
    rows += [(1000 + n, *typo_fns[n % 5](*people[n])) for n in range(100)]
    rows += [
        (2000 + n, *typo_fns[4](*typo_fns[n % 4](*people[n]))) for n in range(100, 120)
    ]
    rows += [
        (3000 + n, *typo_fns[1](*typo_fns[2 + n % 2](*people[n])))
        for n in range(120, 150)
    ]
    rows += [(-1, *person) for person in people[500:]] + [
        (None, *people[0]),
        (7, None, "", "?"),
    ]

    schema = (
        "employee_id long, first_name string, last_name string, date_of_birth string"
    )
    pairs = match_people(inline_rows(any_spark, rows, schema)).collect()
    candidate_pairs = {pair[:2] for pair in pairs if not pair.shared_id}
    predicted_pairs = {
        pair[:2] for pair in pairs if not pair.shared_id and pair.score > 0.5
    }
    true_pairs = {(n, 1000 + n) for n in range(100)} | {
        (n, 2000 + n) for n in range(100, 120)
    }
    both_names_misspelled = {(n, 3000 + n) for n in range(120, 150)}
    true_pairs |= both_names_misspelled
    assert true_pairs <= candidate_pairs
    assert len(predicted_pairs & both_names_misspelled) >= 0.9 * len(
        both_names_misspelled
    )
    assert len(predicted_pairs & true_pairs) >= 0.9 * max(
        len(true_pairs), len(predicted_pairs)
    )
    assert all(pair.shared_id == (pair.employee_id == -1) for pair in pairs)


def test_matching_does_not_shuffle_spelling_variants(frame):
    names = [
        ("Ada", "Moss"),
        ("Adda", "Mos"),
        ("Ben", "Reed"),
        ("Ben", "Read"),
        ("Ada", "Reed"),
    ]
    rows = [(n, *name, "1-2-1980") for n, name in enumerate(names)]
    schema = (
        "employee_id long, first_name string, last_name string, date_of_birth string"
    )
    plans = []
    with watching_writes(plans.append):
        pairs_df = match_people(frame(rows, schema))
    assert collect_sorted_rows(pairs_df, "employee_id", "other_employee_id") == [
        (0, 1),
        (2, 3),
    ]
    variant_plans = "".join(plan for plan in plans if "overlay" in plan)
    assert set(re.findall(r"hashpartitioning\((\w+)", variant_plans)) == {
        "fixed",
        "_groupingexpression",
    }
