"""Readable explanations of a run's findings: fixed-layout text, model prompt, model replies.

Each function takes runs with ``dataset``, ``table_name`` and ``findings``
(an ordered ``array<struct<type, col, desc, severity>>``) and works row by row
with array functions, so it runs wherever the run rows are, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NL = "\n"
# The three standard follow-up actions of the fixed-layout explanation.
STANDARD_ACTIONS = (
    "1. Review the loader that fills this table.",
    "2. Look for failed loads in the last 24 hours.",
    "3. Check that recent schema changes reach the downstream models.",
)


def _table(dataset: str = "dataset", table_name: str = "table_name") -> Column:
    return F.concat_ws(".", F.col(dataset), F.col(table_name))


def _bullets(arr: Column) -> Column:
    return F.transform(arr, lambda f: F.concat(F.lit("  - "), f["desc"]))


def all_clear_text() -> Column:
    return F.concat(F.lit("All quality checks passed for "), _table(), F.lit(": nothing to report."))


def rules_text(findings: str = "findings") -> Column:
    """Fixed-layout explanation: heading, critical block, other block, actions.

    Blocks without findings are left out; a run without findings gets the
    one-line all-clear text.
    """
    crit = F.filter(findings, lambda f: f["severity"] == F.lit("critical"))
    other = F.filter(findings, lambda f: f["severity"].isNull() | (f["severity"] != F.lit("critical")))
    empty = F.array().cast("array<string>")
    crit_block = F.when(
        F.size(crit) > 0,
        F.concat(
            F.array(F.concat(F.lit("Critical findings ("), F.size(crit).cast("string"), F.lit("), act now:"))),
            _bullets(crit),
        ),
    ).otherwise(empty)
    other_block = F.when(
        F.size(other) > 0,
        F.concat(
            F.array(F.concat(F.lit("Other findings ("), F.size(other).cast("string"), F.lit("), to review:"))),
            _bullets(other),
        ),
    ).otherwise(empty)
    lines = F.concat(
        F.array(F.concat(F.lit("Data quality findings for "), _table(), F.lit(":")), F.lit("")),
        crit_block,
        other_block,
        F.array(F.lit(""), F.lit("Next steps:"), *[F.lit(a) for a in STANDARD_ACTIONS]),
    )
    return F.when(F.size(findings) == 0, all_clear_text()).otherwise(F.array_join(lines, NL))


def explain_rules(runs: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Fixed-layout explanation per run with the number of critical and other finding lines."""
    crit = F.size(F.filter("findings", lambda f: f["severity"] == F.lit("critical")))
    return runs.select(
        *keys,
        rules_text().alias("explanation"),
        crit.cast("int").alias("critical_lines"),
        (F.size("findings") - crit).cast("int").alias("other_lines"),
    )


def prompt_text(findings: str = "findings", run_id: str = "run_id") -> Column:
    """Language-model prompt: role, table and run, numbered findings, the request."""
    numbered = F.transform(
        findings,
        lambda f, i: F.concat(
            F.lit("  "), (i + 1).cast("string"), F.lit(". ["), F.upper(f["severity"]), F.lit("] "), f["desc"]
        ),
    )
    lines = F.concat(
        F.array(
            F.lit("Act as a senior data engineer who reviews automatic data quality alerts."),
            F.concat(F.lit("Table "), _table(), F.lit(", run "), F.col(run_id), F.lit(".")),
            F.concat(F.lit("Findings: "), F.size(findings).cast("string")),
        ),
        numbered,
        F.array(
            F.lit(""),
            F.lit(
                "In at most 200 words, summarise in plain language what these findings mean, "
                "name their likely root causes and give concrete remediation steps."
            ),
        ),
    )
    return F.array_join(lines, NL)


def explain_prompt(runs: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Prompt per run with at least one finding, and the number of numbered lines."""
    return runs.where(F.size("findings") > 0).select(
        *keys, prompt_text().alias("prompt"), F.size("findings").cast("int").alias("finding_lines")
    )


ModelFn = Callable[[str], str]


def model_replies(prompts: DataFrame, model: ModelFn, key_cols: Sequence[str]) -> DataFrame:
    """Call ``model`` once per prompt inside the executors, in Arrow batches.

    A failing call gives a NULL reply (the caller falls back to the fixed
    layout); replies are trimmed of surrounding white space.
    """
    out_schema = ", ".join(f"{c} {t}" for c, t in prompts.select(*key_cols).dtypes) + ", reply string"

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies = []
            for prompt in pdf["prompt"]:
                try:
                    text = model(prompt)
                    replies.append(None if text is None else str(text).strip())
                except Exception:
                    replies.append(None)
            out = pdf[list(key_cols)].copy()
            out["reply"] = replies
            yield out

    return prompts.select(*key_cols, "prompt").mapInPandas(call, out_schema)


def explain_batch(
    runs: DataFrame,
    key_cols: Sequence[str],
    replies: DataFrame | None = None,
) -> DataFrame:
    """Explanation and its source per run: 'clean', 'model' or 'rules'.

    ``replies`` holds stored model replies by run key (NULL when the call
    failed); without it, or where a reply is missing, runs with findings get
    the fixed-layout text.
    """
    return with_explanation(runs, key_cols, replies).select(*key_cols, "explanation", "source")


def with_explanation(runs: DataFrame, key_cols: Sequence[str], replies: DataFrame | None = None) -> DataFrame:
    """``runs`` with ``explanation`` and ``source`` added (see ``explain_batch``)."""
    base = runs
    if replies is not None:
        base = base.join(replies.select(*key_cols, "reply"), list(key_cols), "left")
    else:
        base = base.withColumn("reply", F.lit(None).cast("string"))
    has = F.size("findings") > 0
    return base.select(
        *runs.columns,
        F.when(~has, all_clear_text())
        .when(F.col("reply").isNotNull(), F.col("reply"))
        .otherwise(rules_text())
        .alias("explanation"),
        F.when(~has, F.lit("clean"))
        .when(F.col("reply").isNotNull(), F.lit("model"))
        .otherwise(F.lit("rules"))
        .alias("source"),
    )
