"""Alert messages and the alert outbox.

Messages are built as columns (JSON via ``to_json``), one per run, so alerting
scales with the number of runs and never gathers them on the driver. Delivery
itself is not done here: the outbox holds one row per run and channel, and a
sender records each outcome against its row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CHAT_TEXT_LIMIT


def _table() -> Column:
    return F.concat_ws(".", F.col("dataset"), F.col("table_name"))


def marker(findings: str = "findings") -> Column:
    """'red' when any finding is critical, else 'yellow'."""
    crit = F.exists(findings, lambda f: f["severity"] == F.lit("critical"))
    return F.when(crit, F.lit("red")).otherwise(F.lit("yellow"))


def _block(kind: str, text_type: str, text: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("type"), F.struct(F.lit(text_type).alias("type"), text.alias("text")).alias("text")
    )


def chat_payload(explanation: str = "llm_explanation", findings: str = "findings") -> tuple[Column, Column]:
    """``(payload JSON text, section text)`` of the chat alert."""
    section = F.substring(F.col(explanation), 1, CHAT_TEXT_LIMIT)
    crit = F.size(F.filter(findings, lambda f: f["severity"] == F.lit("critical")))
    mark = marker(findings)
    title = F.concat(F.lit("["), F.upper(mark), F.lit("] Data quality alert: "), _table())
    counts = F.concat(
        F.lit("Run: "),
        F.col("run_id"),
        F.lit("\nFindings: "),
        F.size(findings).cast("string"),
        F.lit(" ("),
        crit.cast("string"),
        F.lit(" critical)"),
    )
    payload = F.to_json(
        F.struct(
            title.alias("text"),
            F.array(
                _block("header", "plain_text", title),
                _block("section", "mrkdwn", counts),
                _block("section", "mrkdwn", section),
            ).alias("blocks"),
        )
    )
    return payload, section


def alert_chat_payload(runs: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Chat message per run with findings: marker, JSON payload, length of the text section."""
    payload, section = chat_payload()
    return runs.where(F.size("findings") > 0).select(
        *keys, marker().alias("marker"), payload.alias("payload"), F.length(section).cast("int").alias("explanation_chars")
    )


def email_subject(findings: str = "findings") -> Column:
    return F.concat(F.lit("Data quality alert: "), _table(), F.lit(" has "), F.size(findings).cast("string"), F.lit(" findings"))


def email_body(explanation: str = "llm_explanation") -> Column:
    return F.concat(F.lit("Run ID: "), F.col("run_id"), F.lit("\n\n"), F.col(explanation))


def alert_email_message(runs: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """E-mail per run with findings: subject and body."""
    return runs.where(F.size("findings") > 0).select(*keys, email_subject().alias("subject"), email_body().alias("body"))


def outbox_rows(runs: DataFrame, keys: Sequence[str | Column], channels: Sequence[str]) -> DataFrame:
    """One outbox row per run with findings and configured channel; ``delivered`` starts NULL.

    The channel list is configuration, expanded per row with ``explode`` (no
    join), so the fan-out is local to each partition.
    """
    payload, _ = chat_payload()
    with_findings = runs.where(F.size("findings") > 0)
    if not channels:
        return with_findings.select(
            *keys,
            F.lit(None).cast("string").alias("channel"),
            F.lit(None).cast("string").alias("subject"),
            F.lit(None).cast("string").alias("payload"),
            F.lit(None).cast("boolean").alias("delivered"),
        ).where(F.lit(False))
    fanned = with_findings.select("*", F.explode(F.array(*[F.lit(c) for c in channels])).alias("channel"))
    is_email = F.col("channel") == F.lit("email")
    is_chat = F.col("channel") == F.lit("slack")
    return fanned.select(
        *keys,
        "channel",
        F.when(is_email, email_subject()).alias("subject"),
        F.when(is_email, email_body()).when(is_chat, payload).otherwise(payload).alias("payload"),
        F.lit(None).cast("boolean").alias("delivered"),
    )


SenderFn = Callable[[str | None, str], bool]


def send_outbox(pending: DataFrame, key: Sequence[str], senders: Mapping[str, SenderFn]) -> DataFrame:
    """Deliver pending outbox rows with caller-supplied senders, inside the executors.

    ``senders`` maps a channel to a function of ``(subject, payload)`` that
    returns whether the delivery succeeded; a raised error counts as a failed
    delivery. Rows of channels without a sender are left pending. Returns the
    outcomes: ``key..., channel, delivered``.
    """
    channels = list(senders)
    out_schema = ", ".join(f"{c} {t}" for c, t in pending.select(*key).dtypes) + ", channel string, delivered boolean"
    columns = [*key, "channel"]

    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = []
            for channel, subject, payload in zip(pdf["channel"], pdf["subject"], pdf["payload"]):
                try:
                    results.append(bool(senders[channel](subject, payload)))
                except Exception:
                    results.append(False)
            out = pdf[columns].copy()
            out["delivered"] = results
            yield out

    rows = pending.where(F.col("channel").isin(channels)).select(*key, "channel", "subject", "payload")
    return rows.mapInPandas(deliver, out_schema)


def apply_deliveries(outbox: DataFrame, deliveries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Outbox with the latest recorded outcome per row (``deliveries``: key, channel, delivered, recorded_at)."""
    latest = deliveries.groupBy(*key, "channel").agg(
        F.max_by("delivered", "recorded_at").alias("recorded")
    )
    return outbox.join(latest, [*key, "channel"], "left").select(
        *[c for c in outbox.columns if c != "delivered"], F.coalesce("recorded", "delivered").alias("delivered")
    )


def channel_map(outbox: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per run key: map of channel to delivery outcome (runs without rows get no entry)."""
    return outbox.groupBy(*key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("channel", "delivered")))).alias("alert_channels")
    )


def with_attempts(outbox: DataFrame, attempts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Outbox rows with the outcome of all their delivery attempts (``attempts``: key, channel, delivered).

    One success delivers an alert, whatever came before or after; without success or failure it stays open.
    """
    outcomes = attempts.groupBy(*key, "channel").agg(F.max("delivered").alias("delivered"))
    return outbox.drop("delivered").join(outcomes, [*key, "channel"], "left").select(*outbox.columns)


def delivery_rates(outbox: DataFrame) -> DataFrame:
    """Per channel: alerts, how many were delivered, failed and are open, and the delivered share."""
    done = F.col("delivered")
    return outbox.groupBy("channel").agg(
        F.count("*").alias("alerts"),
        F.count_if(done).alias("delivered_alerts"),
        F.count_if(~done).alias("failed_alerts"),
        F.count_if(done.isNull()).alias("open_alerts"),
        (F.count_if(done) / F.count("*")).alias("delivery_rate"),
    )
