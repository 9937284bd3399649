"""Transformations of the coaching app's per-account variables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import columns, literal, to_named_columns
from sensemill.functions.identifiers import unwrap_object_id
from sensemill.functions.times import parse_dotted_date
from sensemill.operators.combine import join_lookup


def extract_discharge_dates(
    variables: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ``user_id`` and ``ema_start`` for each reported hospital discharge. Unparseable dates become null."""
    discharges = variables.filter(f"var_name = {literal(config.discharge_variable)}")
    return discharges.select(
        *to_named_columns(
            user_id=unwrap_object_id("participant"),
            ema_start=parse_dotted_date("var_value"),
        )
    )


def compute_discharge_lag(overview: DataFrame, discharges: DataFrame) -> DataFrame:
    """Compute ``lag_days`` from the account's discharge date to the first study day for each participant enrolment.

    A long lag suggests that the first surveys were skipped, which shifts the study window. ``n_dates`` is the number of
    distinct discharge dates; if they conflict, ``discharge_date`` is null.
    """
    dates = (
        discharges.distinct()
        .groupBy("user_id")
        .agg(*to_named_columns(n_dates="count(ema_start)", stated="min(ema_start)"))
    )
    return join_lookup(
        overview.filter("is_participant"), dates, ["user_id"], "left"
    ).selectExpr(
        "user_id",
        "part_code",
        "part_code_harm",
        "start_date",
        "coalesce(n_dates, 0) AS n_dates",
        "if(n_dates = 1, stated, NULL) AS discharge_date",
        "datediff(start_date, discharge_date) AS lag_days",
    )


def trim_variable_history(
    variables: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Truncate each variable's history to its most recent characters, since the app does not limit its length."""
    return variables.withColumns(
        columns(former_values=f"right(former_values, {config.history_length})")
    )
