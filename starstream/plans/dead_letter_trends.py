"""Track dead-letter queue growth and detect unusually high dead-letter rates."""

from pyspark.sql import DataFrame

from starstream.model import ARRIVAL_DAY
from starstream.operators.rows import extend, aggregate_by
from starstream.operators.validation import IS_DEAD_LETTER

_DAILY_TOPIC_WINDOW = "PARTITION BY topic ORDER BY unix_date(arrival_day)"


def count_daily_outcomes(messages: DataFrame) -> DataFrame:
    """Count processed messages, dead letters and tombstones per topic and arrival day."""
    return aggregate_by(
        extend(messages, arrival_day=ARRIVAL_DAY),
        "topic",
        "arrival_day",
        messages="count(*)",
        dead_letters=f"count_if({IS_DEAD_LETTER})",
        tombstones="count_if(msg_value IS NULL)",
    )


def compute_queue_growth(daily_counts: DataFrame) -> DataFrame:
    """Add each topic's start- and end-of-day queue length to :func:`count_daily_outcomes` output."""
    running_total = f"sum(dead_letters) OVER ({_DAILY_TOPIC_WINDOW})"
    return extend(
        daily_counts,
        queue_before=f"{running_total} - dead_letters",
        queue_after=running_total,
    )


def _deviance_residual_sql(rate: str) -> str:
    """Build SQL for how many standard deviations a day's dead-letter rate is above ``rate``.

    This is the signed square root of the binomial deviance. Unlike a plain z-score, it does not
    overstate a single dead letter on a low-volume topic.
    """

    def deviance_term_sql(observed: str, expected: str) -> str:
        return f"IF({observed} = 0, 0, {observed} * ln({observed} / ({expected})))"

    failure_term = deviance_term_sql("dead_letters", f"messages * {rate}")
    success_term = deviance_term_sql(
        "(messages - dead_letters)", f"messages * (1 - {rate})"
    )
    return f"sign(dead_letters - messages * {rate}) * sqrt(abs(2 * ({failure_term} + {success_term})))"


def compare_rate_to_baseline(
    daily_counts: DataFrame,
    history_days: int = 14,
    min_history_days: int = 3,
    threshold: float = 3.0,
) -> DataFrame:
    """Compare each topic's daily dead-letter rate to a rolling baseline.

    The baseline pools the previous ``history_days``, excluding outlier days so that one incident
    does not mask the next. If every day is an outlier, all are included. ``is_alert`` is true when
    ``z_score`` exceeds ``threshold`` and the topic has at least ``min_history_days`` of history.
    """
    history_window = f"OVER ({_DAILY_TOPIC_WINDOW} RANGE BETWEEN {history_days} PRECEDING AND 1 PRECEDING)"

    def pooled_rate_sql(condition: str) -> str:
        total_dead_letters = (
            f"sum(IF({condition}, dead_letters, NULL)) {history_window}"
        )
        total_messages = f"sum(IF({condition}, messages, NULL)) {history_window}"
        return f"({total_dead_letters} + 0.5D) / ({total_messages} + 1)"

    rates = extend(
        daily_counts.drop("tombstones"),
        dead_letter_rate="dead_letters / messages",
        history_days=f"count(*) {history_window}",
        plain_rate=pooled_rate_sql("true"),
    )
    rates = extend(
        rates, stood_out=f"{_deviance_residual_sql('plain_rate')} > {threshold}"
    )
    rates = extend(
        rates,
        baseline_rate=f"coalesce({pooled_rate_sql('stood_out IS NOT TRUE')}, plain_rate)",
    )
    rates = extend(
        rates,
        expected_dead_letters="messages * baseline_rate",
        z_score=_deviance_residual_sql("baseline_rate"),
    )
    is_alert = f"(history_days >= {min_history_days} AND z_score > {threshold}) IS TRUE"
    return extend(rates, is_alert=is_alert).drop("plain_rate", "stood_out")
