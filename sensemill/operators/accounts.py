"""Identity checks: multi-device accounts, linked accounts and mistyped participant codes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensemill.functions.expressions import case_when, columns, to_named_columns
from sensemill.functions.identifiers import IOS
from sensemill.functions.times import SECONDS_PER_DAY, time_bucket
from sensemill.functions.values import lower_ascii
from sensemill.operators.combine import join_lookup, union_by_name
from sensemill.operators.components import connected_components
from sensemill.session import materialize

_HAS_IOS_ACCOUNT = f"platform = '{IOS}' AND user_id IS NOT NULL"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def find_multi_device_accounts(events: DataFrame) -> DataFrame:
    """Return the devices of each multi-device iOS account and flag overlapping usage periods.

    Ordered by first use, a device is ``concurrent`` if it overlaps with any earlier device or with the next one. To avoid
    pairwise comparisons, devices are compared within their first day and against aggregates of the other days.
    """
    devices = materialize(
        events.filter(f"{_HAS_IOS_ACCOUNT} AND device_id <> ''")
        .groupBy("user_id", "device_id")
        .agg(
            *to_named_columns(
                n_events="count(*)",
                first_time="min(timestamp)",
                last_time="max(timestamp)",
            )
        )
        .withColumns(
            columns(
                first_day=f"coalesce({time_bucket('first_time', SECONDS_PER_DAY)}, -1)"
            )
        )
    )
    cross_day_window = "PARTITION BY user_id ORDER BY first_day"
    cross_day_bounds = (
        devices.groupBy("user_id", "first_day")
        .agg(
            *to_named_columns(
                n="count(*)", first_time="min(first_time)", last_time="max(last_time)"
            )
        )
        .selectExpr(
            "user_id",
            "first_day",
            "sum(n) OVER (PARTITION BY user_id) AS n_devices",
            f"max(last_time) OVER ({cross_day_window} {_PRECEDING_ROWS_FRAME}) AS earlier_end",
            f"lead(first_time) OVER ({cross_day_window}) AS later_start",
        )
        .filter("n_devices > 1")
    )
    same_day_window = "PARTITION BY user_id, first_day ORDER BY first_time, device_id"
    overlaps_earlier = f"greatest(earlier_end, max(last_time) OVER ({same_day_window} {_PRECEDING_ROWS_FRAME})) >= first_time"
    overlaps_later = (
        f"least(later_start, lead(first_time) OVER ({same_day_window})) <= last_time"
    )
    return (
        devices.join(cross_day_bounds, ["user_id", "first_day"])
        .withColumns(
            columns(concurrent=f"({overlaps_earlier} OR {overlaps_later}) IS TRUE")
        )
        .select(
            "user_id",
            "device_id",
            "n_devices",
            "n_events",
            "first_time",
            "last_time",
            "concurrent",
        )
    )


def find_linked_accounts(enrolments: DataFrame, events: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by a shared participant or iOS device.

    Accounts sharing a link key are each connected to its smallest ``user_id``, so the edge count grows linearly.
    """
    participant_links = enrolments.filter("user_id <> ''").selectExpr(
        "user_id", "part_code_harm", "concat('participant ', part_code_harm) AS tie"
    )
    device_links = events.filter(_HAS_IOS_ACCOUNT).selectExpr(
        "user_id", "concat('phone ', nullif(device_id, '')) AS tie"
    )
    links = materialize(union_by_name([participant_links, device_links]).distinct())
    hubs = links.groupBy("tie").agg(*to_named_columns(hub="min(user_id)"))
    edges = (
        join_lookup(links, hubs, ["tie"])
        .filter("user_id <> hub")
        .select("user_id", "hub")
    )
    components = connected_components(edges.hint("rebalance")).withColumnRenamed(
        "node", "user_id"
    )
    members = links.join(components, "user_id", "left").withColumns(
        columns(group_id="coalesce(component, user_id)")
    )
    group_sizes = members.groupBy("group_id").agg(
        *to_named_columns(
            n_accounts="count(DISTINCT user_id)",
            n_participants="count(DISTINCT part_code_harm)",
        )
    )
    members_with_sizes = join_lookup(
        members.select("user_id", "group_id").distinct(), group_sizes, ["group_id"]
    )
    return members_with_sizes.select(
        "user_id", "group_id", "n_accounts", "n_participants"
    )


def match_mistyped_codes(surveys: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fuzzy-match survey codes that have no account to enrolled codes within an edit distance of 1.

    Leading and trailing spaces and ASCII case are ignored. ``suggestion`` is set only if the closest match is unique.
    Codes are joined on blocking keys, with enrolled codes pre-aggregated per key, so no candidate pairs are generated.
    """
    enrolled_codes = (
        accounts.filter("nickname IS NOT NULL")
        .selectExpr("nickname AS code")
        .distinct()
    )
    unmatched_codes = (
        surveys.filter("participantcode IS NOT NULL")
        .groupBy(*to_named_columns(code="participantcode"))
        .agg(*to_named_columns(n_surveys="count(*)"))
        .join(enrolled_codes, "code", "left_anti")
    )
    candidates = (
        _build_blocking_keys(enrolled_codes, as_shorter="inserted", as_longer="deleted")
        .groupBy("edit", "key")
        .agg(*to_named_columns(n="count(*)", candidate="min(code)"))
    )
    unmatched_keys = _build_blocking_keys(
        unmatched_codes, as_shorter="deleted", as_longer="inserted"
    )
    # An exact match also matches on every substitution key, so other matches count only if there is no exact match.
    exact_match_filter = "FILTER (WHERE edit = 'none')"
    best_match_exprs = to_named_columns(
        distance=case_when(
            {f"sum(n) {exact_match_filter} > 0": "0", "sum(n) > 0": "1"}
        ),
        n_candidates=f"coalesce(sum(n) {exact_match_filter}, sum(n), 0)",
        suggestion=f"coalesce(min(candidate) {exact_match_filter}, min(candidate))",
    )
    # Force a sort-merge join: Spark's size estimate ignores the many keys per code and could trigger a broadcast.
    return (
        join_lookup(unmatched_keys.hint("merge"), candidates, ["edit", "key"], "left")
        .groupBy(*to_named_columns(participantcode="code"), "n_surveys")
        .agg(*best_match_exprs)
        .withColumns(columns(suggestion="if(n_candidates = 1, suggestion, NULL)"))
    )


def _build_blocking_keys(
    codes: DataFrame, as_shorter: str, as_longer: str
) -> DataFrame:
    """Generate blocking keys such that two codes one edit apart share exactly one key. Long keys are hashed.

    For a substitution, the codes match once that position is removed. For an insertion, removing one character from the
    longer code gives the shorter. In a run of identical characters only the first is removed, as all give the same key.
    """
    is_run_start = (
        "position = 1 OR substr(text, position, 1) <> substr(text, position - 1, 1)"
    )
    substitution_label = "concat('replaced at ', position)"
    edit_labels = case_when(
        {
            "position = 0": f"array('none', '{as_shorter}')",
            is_run_start: f"array({substitution_label}, '{as_longer}')",
        },
        otherwise=f"array({substitution_label})",
    )
    return (
        codes.selectExpr("*", f"{lower_ascii('trim(code)')} AS text")
        .selectExpr("*", "explode(sequence(0, length(text))) AS position")
        .selectExpr(
            "*", "if(position = 0, text, overlay(text, '', position, 1)) AS key"
        )
        .selectExpr(
            *codes.columns,
            f"explode({edit_labels}) AS edit",
            "if(length(key) < 64, key, sha2(key, 256)) AS key",
        )
    )
