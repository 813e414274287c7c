"""Order lifecycle metrics: status transitions, backlog, milestones and outcome probabilities."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from changeflow.functions.rows import SUM_DECIMAL_TYPE, is_distinct_from, sum_or_zero
from changeflow.functions.times import epoch_millis_to_day, day_to_date
from changeflow.operators.capture import CREATE, UPDATE
from changeflow.operators.ordered import OrderedGroups, exact_median, latest_before
from changeflow.operators.replay import to_keyed_states, state_after, get_table_events
from changeflow.shop import CANCELLED, DELIVERED, ORDERS, STATUSES
from changeflow.sources.scratch import materialize

_TRANSITION_COLUMNS = ["from_status", "to_status"]


def _status_pair() -> list[Column]:
    return [
        col("before.status").alias("from_status"),
        col("after.status").alias("to_status"),
    ]


def status_transitions(envelopes: DataFrame) -> DataFrame:
    """Count each status transition and summarise the dwell time in its source status.

    Dwell time is measured from the order's creation or previous transition. It is null if the
    log contains neither.
    """
    is_update = col("op") == UPDATE
    status_events = (
        get_table_events(envelopes, ORDERS, [CREATE, UPDATE])
        .select("order_id", "log_seq", "ts_ms", "op", *_status_pair())
        .where(~is_update | is_distinct_from(col("from_status"), col("to_status")))
    )
    timelines = OrderedGroups(
        status_events, ["order_id"], ["log_seq"], drop_copies=True
    ).scan(since_ms=latest_before(col("ts_ms")))
    dwell_ms = (col("ts_ms") - col("since_ms")).alias("stay_ms")
    transitions = materialize(
        timelines.rows.where(is_update).select(
            *_TRANSITION_COLUMNS, "order_id", "log_seq", dwell_ms
        )
    )

    totals = transitions.groupBy(*_TRANSITION_COLUMNS).agg(
        count("*").alias("transition_count"),
        count_distinct("order_id").alias("order_count"),
        count("stay_ms").alias("timed_count"),
        (avg("stay_ms") / 1000).alias("mean_stay_seconds"),
    )
    medians = exact_median(
        transitions, _TRANSITION_COLUMNS, "stay_ms", row_id="log_seq"
    ).select(
        struct(*_TRANSITION_COLUMNS).alias("move"),
        (col("median") / 1000).alias("median_stay_seconds"),
    )
    return totals.join(
        medians, struct(*_TRANSITION_COLUMNS) == col("move"), "left"
    ).drop("move")


def daily_status_backlog(orders: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Compute the end-of-day order count and amount per status for each day of the log.

    Uses a running sum of each order's daily deltas instead of rebuilding the table for every
    day. Each window partition has at most one row per day.
    """
    table = ORDERS.narrowed("status", "total_amount")
    events = get_table_events(envelopes, table).withColumn(
        "day", epoch_millis_to_day(col("ts_ms"))
    )
    first_day, last_day = events.agg(F.min("day"), F.max("day")).first()

    end_of_day_states = events.groupBy("order_id", "day").agg(
        F.max(struct("log_seq", state_after().alias("state"))).alias("last")
    )
    timeline = end_of_day_states.select("order_id", "day", "last.*").unionByName(
        to_keyed_states(orders, table), allowMissingColumns=True
    )
    # Clocks can go backwards, so the highest log_seq stays in effect even if it has an earlier day.
    order_window = Window.partitionBy("order_id").orderBy("day")
    effective_states = timeline.withColumn(
        "state", F.max(struct("log_seq", "state")).over(order_window)["state"]
    ).withColumn("replaced", lag("state").over(order_window))

    signed_images = effective_states.select(
        coalesce("day", lit(first_day)).alias("day"),
        expr("stack(2, 1, state, -1, replaced) AS (sign, image)"),
    )
    deltas = (
        signed_images.where(col("image").isNotNull())
        .groupBy("image.status", "day")
        .agg(
            F.sum("sign").alias("orders"),
            sum_or_zero(col("sign") * col("image.total_amount")).alias("amount"),
        )
    )
    status_window = Window.partitionBy("status").orderBy("day")
    running_totals = deltas.select(
        "day",
        coalesce(lead("day").over(status_window) - 1, lit(last_day)).alias("until"),
        "status",
        F.sum("orders").over(status_window).alias("order_count"),
        F.sum("amount").over(status_window).cast(SUM_DECIMAL_TYPE).alias("amount"),
    )
    daily_totals = running_totals.where(col("order_count") > 0).withColumn(
        "day", explode(sequence("day", "until"))
    )
    snapshot_date = day_to_date(col("day")).alias("snapshot_date")
    return daily_totals.select(snapshot_date, "status", "order_count", "amount")


def order_milestones(lake: DataFrame) -> DataFrame:
    """Return when each order first reached each status, and how long shipping and delivery took."""
    first_reached_aggs = [
        F.min(when(col("status") == status, col("updated_at"))).alias(f"{status}_at")
        for status in STATUSES
    ]
    milestones = (
        lake.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("created_at").alias("created_at"), *first_reached_aggs)
    )
    created_seconds = unix_seconds("created_at")
    return milestones.withColumns(
        {
            "seconds_to_ship": unix_seconds("shipped_at") - created_seconds,
            "seconds_to_deliver": unix_seconds("delivered_at") - created_seconds,
        }
    )


def status_outcome_odds(envelopes: DataFrame) -> DataFrame:
    """Compute delivery and cancellation probabilities per payment method and open status.

    Each method's observed transitions form an absorbing Markov chain. Spark aggregates the log to
    one count per method and status pair, then each method's small linear system is solved exactly.
    """
    outcomes = [DELIVERED, CANCELLED]
    transition_counts = (
        get_table_events(envelopes, ORDERS, [UPDATE])
        .select("log_seq", "after.payment_method", *_status_pair())
        .where(
            (col("from_status") != col("to_status"))
            & ~col("from_status").isin(outcomes)
        )
        .distinct()
        .groupBy("payment_method", *_TRANSITION_COLUMNS)
        .count()
    )

    # Nested so that it is pickled by value and runs on executors without this package installed.
    def solve_markov_chain(transitions: pa.Table) -> pa.Table:
        statuses = transitions["from_status"].unique().to_pylist()
        index = {status: i for i, status in enumerate([*statuses, *outcomes])}
        # The last column collects transitions to non-outcome statuses with no outgoing transitions.
        count_matrix = np.zeros((len(statuses), len(index) + 1), dtype=np.int64)
        for row in transitions.to_pylist():
            count_matrix[
                index[row["from_status"]], index.get(row["to_status"], -1)
            ] += row["count"]
        transition_probs = count_matrix / count_matrix.sum(axis=1, keepdims=True)
        transient_probs = transition_probs[:, : len(statuses)]
        result = {
            "payment_method": pa.repeat(
                transitions["payment_method"][0], len(statuses)
            ),
            "status": statuses,
            "move_count": count_matrix.sum(axis=1),
        }
        for outcome in outcomes:
            direct_probs = transition_probs[:, index[outcome]]
            # Statuses that cannot reach the outcome stay at 0, which keeps the system nonsingular.
            can_reach = direct_probs > 0
            for _ in statuses:
                can_reach = can_reach | (transient_probs @ can_reach > 0)
            coefficients = (
                np.eye(can_reach.sum()) - transient_probs[np.ix_(can_reach, can_reach)]
            )
            absorption_probs = np.zeros(len(statuses))
            absorption_probs[can_reach] = np.linalg.solve(
                coefficients, direct_probs[can_reach]
            )
            result[f"p_{outcome}"] = absorption_probs.clip(0.0, 1.0)
        return pa.table(result)

    return transition_counts.groupBy("payment_method").applyInArrow(
        solve_markov_chain,
        "payment_method string, status string, move_count bigint, "
        "p_delivered double, p_cancelled double",
    )
