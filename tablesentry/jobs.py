"""Named jobs over a warehouse folder.

Each job takes a session and the folder that holds the stored tables (one
Parquet dataset per table) and returns one result DataFrame. Parameters
default to the scheduled daily sweep of 2027-01-01 06:30 UTC (``SWEEP``) and
can be overridden per call. Jobs that write (audit log, outbox, snapshots,
profile history, stream sinks) keep their tables under the session's
``spark.checkpoint.dir``, in a folder per warehouse and job.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import DEFAULT_CHANNELS, SAMPLE_CAP, SAMPLE_FRACTION, CheckConfig
from .functions.times import instant_literal, utc_date
from .operators import alerts, approx, causes, checks, distribution, explain, history, incremental, levels, linkage, profile, renames, schema_diff, volume
from .plans import cycle
from .plans import monitor as mon
from .plans import requests as req
from .plans.catalog import check_catalog
from .plans.publish import LoadGate
from .session import shared_dir
from .sources import audit_log, registry
from .sources.requests import validate_requests as parse_requests
from .sources.warehouse import (
    Warehouse,
    row_counts,
    sample_table as draw_sample,
    scan_table as read_table,
    schema_snapshot as snapshot_of,
    sql_query as run_sql,
    union_all,
)

UTC = timezone.utc
# Datasets and tables of the monitored warehouse.
MONITORED_LAYOUT = {
    "ecommerce": ("shop_orders", "shop_customers", "shop_products"),
    "marketing": ("ad_campaigns",),
}
# The scheduled sweep: run time, volume as-of day and standard bounds.
SWEEP = CheckConfig(run_time=datetime(2027, 1, 1, 6, 30, tzinfo=UTC), as_of=date(2027, 1, 1))
# Day-by-day drift is judged through the last full day of the event span.
DRIFT_AS_OF = date(2026, 12, 31)
PRIMARY = ("ecommerce", "shop_orders")
SAMPLE_SEED = 42
# Default caller SQL: order volume and value by customer segment.
DEFAULT_SQL = """
SELECT c.segment, o.status, count(*) AS orders, round(sum(nullif(o.amount, double('NaN'))), 2) AS amount
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.segment, o.status
"""


def warehouse(root: str) -> Warehouse:
    """The monitored warehouse stored under ``root``."""
    return Warehouse(root, MONITORED_LAYOUT)


def _primary(spark: SparkSession, root: str, table: tuple[str, str] = PRIMARY) -> DataFrame:
    return read_table(warehouse(root), spark, *table)


def _state(spark: SparkSession, root: str, scope: str) -> mon.MonitorState:
    return mon.MonitorState.for_warehouse(spark, root, scope)


def _registered(spark: SparkSession, root: str, use_date_cols: bool = True) -> tuple[list, list[mon.CheckedTable]]:
    """Resolved registry entries and the existing tables to check, each once."""
    wh = warehouse(root)
    listed = wh.read_named(spark, "monitored_tables")
    opened = registry.open_registered(spark, listed, wh)
    entries = registry.resolve_registry(spark, listed, wh, opened)
    tables = []
    for e in entries:
        if e.table_exists:
            df = opened[(e.dataset, e.table_name)]
            date_col = e.date_col if (use_date_cols and e.date_col_usable) else None
            tables.append(mon.CheckedTable(e.dataset, e.table_name, df, date_col))
    return entries, tables


# --- sources -------------------------------------------------------------------------


def scan_table(spark: SparkSession, root: str, table: tuple[str, str] = PRIMARY) -> DataFrame:
    """Every stored row and column of one table (by default the orders), as stored."""
    return _primary(spark, root, table)


def sql_query(spark: SparkSession, root: str, sql: str = DEFAULT_SQL, args: dict | None = None) -> DataFrame:
    """Caller SQL over the monitored tables, registered as views by table name."""
    return run_sql(spark, warehouse(root), sql, args)


def schema_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Top-level columns of each monitored table with type label and mode."""
    return snapshot_of(spark, warehouse(root).existing(spark))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count of each monitored table."""
    return row_counts(warehouse(root).existing(spark))


def sample_table(
    spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION, cap: int = SAMPLE_CAP, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Repeatable ~10% row sample of the orders table, at most 100,000 rows."""
    return draw_sample(_primary(spark, root), fraction, cap, seed)


def daily_row_counts(
    spark: SparkSession, root: str, date_col: str = "created_at", as_of: date = SWEEP.as_of, lookback_days: int = 7
) -> DataFrame:
    """Rows per UTC day of the order time over the lookback window, sorted by day."""
    return volume.daily_row_counts(_primary(spark, root), date_col, as_of, lookback_days).orderBy("dt")


def baseline_schema_latest(spark: SparkSession, root: str, run_time: datetime = SWEEP.run_time) -> DataFrame:
    """Each table's latest stored schema capture before the run."""
    return schema_diff.baseline_schema_latest(warehouse(root).read_named(spark, "schema_snapshots"), run_time)


def registry_tables(spark: SparkSession, root: str) -> DataFrame:
    """Distinct registry entries with existence and date-column checks."""
    wh = warehouse(root)
    return registry.registry_tables(
        wh.read_named(spark, "monitored_tables"), registry.stored_columns(spark, wh), len(wh.qualified_names())
    )


def audit_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the audit log without exact repeats, as a new version that replaces the old one."""
    state = _state(spark, root, "audit_dedup")
    stored = warehouse(root).read_named(spark, "dq_audit_log")
    audit_log.ensure_audit_table(state.audit, stored)
    state.audit.replace(audit_log.dedup_audit(audit_log.read_audit_table(state.audit, spark)))
    return audit_log.read_audit_table(state.audit, spark)


# --- profiles ------------------------------------------------------------------------


def profile_columns(spark: SparkSession, root: str, table: tuple[str, str] = PRIMARY) -> DataFrame:
    """Full statistical profile of every column of one table (by default the orders)."""
    return profile.profile_columns(_primary(spark, root, table))


def profile_null_rate(spark: SparkSession, root: str) -> DataFrame:
    """Missing share per column (one aggregation pass)."""
    return profile.scan_statistics(_primary(spark, root)).select("ordinal", "column_name", "null_rate")


def profile_extrema(spark: SparkSession, root: str) -> DataFrame:
    """Least and greatest value per numeric column (one aggregation pass)."""
    return profile.scan_statistics(_primary(spark, root)).select("ordinal", "column_name", "min_val", "max_val")


def profile_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct present values per orders column."""
    return profile.value_profile(_primary(spark, root)).select("ordinal", "column_name", "cardinality")


def profile_top_values(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent present values per orders column, most frequent first."""
    return profile.value_profile(_primary(spark, root)).select("ordinal", "column_name", "top_values")


def profile_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample standard deviation per numeric orders column."""
    return profile.number_profile(_primary(spark, root), quartiles=False).select("ordinal", "column_name", "mean", "std")


def profile_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower and upper quartile per numeric orders column."""
    return profile.number_profile(_primary(spark, root)).select("ordinal", "column_name", "p25", "p75")


def profile_table(
    spark: SparkSession, root: str, run_time: datetime = SWEEP.run_time, table: tuple[str, str] = PRIMARY
) -> DataFrame:
    """Whole-table profile of one table (by default the orders) with table fields on each column row."""
    return profile.profile_table(_primary(spark, root, table), *table, run_time)


def profile_all_tables(spark: SparkSession, root: str, run_time: datetime = SWEEP.run_time) -> DataFrame:
    """Profiles of every registered table that exists, side by side."""
    _, tables = _registered(spark, root)
    return mon.profile_tables(tables, SWEEP.with_(run_time=run_time))


def profile_by_day(spark: SparkSession, root: str, date_col: str = "created_at") -> DataFrame:
    """Missing share of every column per UTC day of the order time (NULL day for NULL times)."""
    df = _primary(spark, root)
    return profile.column_null_rates_by(df, utc_date(F.col(date_col)), "dt").select(
        "dt", "column_name", "row_count", "null_rate"
    )


def profile_table_sampled(
    spark: SparkSession, root: str, run_time: datetime = SWEEP.run_time, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Profile from a repeatable 10% sample capped at 100,000 rows; row_count is the whole table."""
    df = _primary(spark, root)
    shared_dir(spark)
    # Every statistic reads the sample: draw it once.
    sample = draw_sample(df, SAMPLE_FRACTION, SAMPLE_CAP, seed).checkpoint(eager=True)
    return profile.profile_table(df, *PRIMARY, run_time, sample=sample)


def cardinality_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values per orders column from one sketch pass."""
    return approx.cardinality_approx(_primary(spark, root))


def quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated quartiles per numeric orders column from one sketch pass."""
    return approx.quartiles_approx(_primary(spark, root))


def top_values_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated most frequent values per orders column from one sketch pass."""
    return approx.top_values_approx(_primary(spark, root))


def profile_append(spark: SparkSession, root: str, run_time: datetime = SWEEP.run_time) -> DataFrame:
    """Append the sweep's profiles to the profile history (once per run) and return the history."""
    cfg = SWEEP.with_(run_time=run_time)
    state = _state(spark, root, "profile_append")
    rows = profile_all_tables(spark, root, run_time).withColumn("run_id", F.lit(cfg.run_id))
    ordered = rows.select("dataset", "table_name", "run_id", *[c for c in rows.columns if c not in ("dataset", "table_name", "run_id")])
    state.profiles.append_new(ordered, ["dataset", "table_name", "run_id", "ordinal"])
    return state.profiles.read(spark).select(*ordered.columns)


# --- rules ---------------------------------------------------------------------------


def profile_incremental(spark: SparkSession, root: str, loaded_at: str = "ingested_at") -> DataFrame:
    """Profile of the orders after each daily load, from one stored summary per load.

    A run counts the rows of each load date, which reads one column, and summarises only those dates that have no summary
    or another number of rows than it tells of.
    """
    orders = _primary(spark, root)
    store = _state(spark, root, "profile_incremental").load_summaries
    day = utc_date(F.col(loaded_at))
    shared_dir(spark)
    loads = orders.groupBy(day.alias("load_date")).agg(F.count("*").alias("load_rows")).checkpoint()
    newest = lambda rows: rows.join(rows.groupBy("load_date").agg(F.max("built").alias("built")), ["load_date", "built"])
    known, build = None, 0
    if store.exists(spark):
        known = newest(store.read(spark))
        build = store.read(spark).agg(F.max("built")).first()[0] + 1
    due = loads if known is None else loads.join(known.select("load_date", "load_rows").distinct(), ["load_date", "load_rows"], "left_anti")
    dates = sorted(r.load_date for r in due.collect())
    if dates:
        start, end = (instant_literal(datetime(d.year, d.month, d.day, tzinfo=UTC)) for d in (dates[0], dates[-1]))
        span = (F.col(loaded_at) >= start) & (F.col(loaded_at) < end + F.expr("INTERVAL 1 DAY"))
        fresh = incremental.load_summaries(orders.where(span & day.isin(dates)), day)
        store.append(fresh.withColumn("built", F.lit(build)))
    stored = newest(store.read(spark)).join(loads.select("load_date"), "load_date", "left_semi")
    return incremental.running_profiles(stored)


def null_flags(spark: SparkSession, root: str, bound: float = SWEEP.null_warning) -> DataFrame:
    """Orders columns whose missing share is above the warning bound, with a message."""
    return checks.null_flags(profile.scan_statistics(_primary(spark, root)), bound)


def null_rate_anomalies(spark: SparkSession, root: str, warning: float = SWEEP.null_warning) -> DataFrame:
    """Orders columns graded by missing share (critical at 20%, medium at the warning bound)."""
    return checks.null_rate_anomalies(profile.scan_statistics(_primary(spark, root)), warning, SWEEP.null_critical)


def iqr_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Numeric orders columns with extremes outside the IQR fences."""
    return checks.iqr_anomalies(profile.number_profile(_primary(spark, root)), SWEEP.iqr_fence)


def zscore_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Numeric orders columns whose extremes lie over three standard deviations from the mean."""
    return checks.zscore_anomalies(profile.number_profile(_primary(spark, root), quartiles=False))


def low_cardinality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Orders columns with fewer than five distinct present values."""
    return checks.low_cardinality_flags(profile.value_profile(_primary(spark, root)))


def _ratio(spark: SparkSession, root: str, as_of: date, lookback_days: int, date_col: str) -> DataFrame:
    df = _primary(spark, root)
    keys = ["dataset", "table_name"]
    lit_keys = [F.lit(PRIMARY[0]).alias("dataset"), F.lit(PRIMARY[1]).alias("table_name")]
    daily = volume.daily_row_counts(df, date_col, as_of, lookback_days).select(*lit_keys, "dt", "row_count")
    current = df.agg(F.count(F.lit(1)).alias("current_rows")).select(*lit_keys, "current_rows")
    return volume.volume_ratio(daily, current, keys)


def volume_ratio(
    spark: SparkSession, root: str, as_of: date = SWEEP.as_of, lookback_days: int = 7, date_col: str = "created_at"
) -> DataFrame:
    """Whole-table rows against the mean daily count over the lookback."""
    return _ratio(spark, root, as_of, lookback_days, date_col)


def volume_drift(
    spark: SparkSession, root: str, as_of: date = SWEEP.as_of, lookback_days: int = 7, date_col: str = "created_at"
) -> DataFrame:
    """The whole-table volume ratio graded (critical below 0.70, high above 2.0)."""
    return volume.volume_drift(_ratio(spark, root, as_of, lookback_days, date_col), lookback_days).drop(
        "dataset", "table_name"
    )


def volume_drift_daily(
    spark: SparkSession, root: str, as_of: date = DRIFT_AS_OF, lookback_days: int = 7, date_col: str = "created_at"
) -> DataFrame:
    """Days whose count left the 0.70..2.0 band of the preceding days' mean, outages included."""
    counts = volume.day_counts(_primary(spark, root), date_col, as_of)
    return volume.volume_drift_daily(counts, as_of, lookback_days)


def _registered_day_counts(spark: SparkSession, root: str, until: date) -> DataFrame:
    """``(dataset, table_name, dt, day_rows)`` of every registered table with a usable date column."""
    _, tables = _registered(spark, root)
    counts = [
        volume.day_counts(t.df, t.date_col, until).select(
            F.lit(t.dataset).alias("dataset"), F.lit(t.table_name).alias("table_name"), "dt", "day_rows"
        )
        for t in tables
        if t.date_col
    ]
    return union_all(counts) if counts else spark.createDataFrame([], "dataset string, table_name string, dt date, day_rows bigint")


def volume_drift_all_tables(
    spark: SparkSession, root: str, as_of: date = DRIFT_AS_OF, lookback_days: int = 7
) -> DataFrame:
    """Day-by-day volume drift of every registered table with a usable date column."""
    counts = _registered_day_counts(spark, root, as_of)
    return volume.volume_drift_daily(counts, as_of, lookback_days, keys=["dataset", "table_name"])


def volume_change_points(spark: SparkSession, root: str, until: date = DRIFT_AS_OF) -> DataFrame:
    """Days on which a registered table's daily volume moved to a lasting new level."""
    return levels.volume_change_points(_registered_day_counts(spark, root, until), until)


def distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each numeric column of the registered tables shifted from week to week, also where its mean stayed."""
    shared_dir(spark)
    _, tables = _registered(spark, root)
    weekly = [distribution.weekly_values(t.df, t.dataset, t.table_name, t.date_col) for t in tables if t.date_col]
    return distribution.distribution_drift([w for w in weekly if w is not None])


def volume_spike_causes(
    spark: SparkSession, root: str, as_of: date = DRIFT_AS_OF, lookback_days: int = 7, date_col: str = "created_at"
) -> DataFrame:
    """For each day with a volume spike of the orders table: real growth, or rows loaded repeatedly."""
    return volume.volume_spike_causes(_primary(spark, root), date_col, as_of, lookback_days)


# --- schema --------------------------------------------------------------------------


def _baseline(spark: SparkSession, root: str, run_time: datetime) -> DataFrame:
    return schema_diff.baseline_schema_latest(warehouse(root).read_named(spark, "schema_snapshots"), run_time)


def _primary_schema(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_of(spark, {PRIMARY: _primary(spark, root)})


def schema_added(spark: SparkSession, root: str, run_time: datetime = SWEEP.run_time) -> DataFrame:
    """Orders columns that are new since the latest stored capture before the run."""
    return schema_diff.schema_added(_primary_schema(spark, root), _baseline(spark, root, run_time))


def schema_removed(spark: SparkSession, root: str, run_time: datetime = SWEEP.run_time) -> DataFrame:
    """Orders columns that disappeared since the latest stored capture before the run."""
    return schema_diff.schema_removed(_primary_schema(spark, root), _baseline(spark, root, run_time))


def _registered_schemas(spark: SparkSession, root: str) -> DataFrame:
    _, tables = _registered(spark, root)
    return mon.current_schemas(spark, tables)


def schema_changes(spark: SparkSession, root: str, run_time: datetime = SWEEP.run_time) -> DataFrame:
    """Added and removed columns of every registered table against its latest capture."""
    return schema_diff.schema_changes(_registered_schemas(spark, root), _baseline(spark, root, run_time))


def schema_type_changes(spark: SparkSession, root: str, run_time: datetime = SWEEP.run_time) -> DataFrame:
    """Columns of registered tables whose type changed since their latest capture."""
    return schema_diff.schema_type_changes(_registered_schemas(spark, root), _baseline(spark, root, run_time))


def schema_history_changes(spark: SparkSession, root: str) -> DataFrame:
    """Columns added or removed between consecutive stored captures of each table."""
    return schema_diff.schema_history_changes(warehouse(root).read_named(spark, "schema_snapshots"))


def column_renames(spark: SparkSession, root: str, run_time: datetime = SWEEP.run_time) -> DataFrame:
    """Columns that got another name, over all stored captures and the registered tables' current schemas."""
    columns = ["dataset", "table_name", "captured_at", "ordinal", "column_name", "data_type", "mode"]
    current = _registered_schemas(spark, root).withColumn("captured_at", instant_literal(run_time))
    stored = warehouse(root).read_named(spark, "schema_snapshots")
    return renames.column_renames(stored.select(*columns).unionByName(current.select(*columns)))


def schema_snapshot_append(spark: SparkSession, root: str, run_time: datetime = SWEEP.run_time) -> DataFrame:
    """Store each registered table's current schema as a capture at the run time (once per run)."""
    state = _state(spark, root, "schema_snapshot_append")
    stored = warehouse(root).read_named(spark, "schema_snapshots").select(*schema_diff.SNAPSHOT_COLUMNS)
    if not state.snapshots.exists(spark):
        state.snapshots.replace(stored)
    _, tables = _registered(spark, root)
    current = mon.current_schemas(spark, tables).select(
        "dataset", "table_name", instant_literal(run_time).alias("captured_at"), "ordinal", "column_name", "data_type", "mode"
    )
    state.snapshots.append_new(current, ["dataset", "table_name", "captured_at", "ordinal"])
    return state.snapshots.read(spark).select(*schema_diff.SNAPSHOT_COLUMNS)


# --- detection and monitoring ----------------------------------------------------------


def _checked(spark: SparkSession, root: str, table: tuple[str, str], cfg: CheckConfig) -> mon.CheckedTable:
    df = _primary(spark, root, table)
    return mon.CheckedTable(*table, df, cfg.date_col if cfg.date_col in df.columns else None)


def detect_anomalies(
    spark: SparkSession, root: str, cfg: CheckConfig = SWEEP, table: tuple[str, str] = PRIMARY
) -> DataFrame:
    """All findings of one table (by default the orders) in detection order, with the latest stored schema as baseline."""
    base = _baseline(spark, root, cfg.run_time)
    return mon.detect_findings(spark, [_checked(spark, root, table, cfg)], cfg, base)


def findings_all_tables(spark: SparkSession, root: str, cfg: CheckConfig = SWEEP) -> DataFrame:
    """All findings of every registered table in one job, positions restarting per table."""
    _, tables = _registered(spark, root)
    return mon.detect_findings(spark, tables, cfg, _baseline(spark, root, cfg.run_time))


def monitor_table(
    spark: SparkSession,
    root: str,
    cfg: CheckConfig = SWEEP,
    model=None,
    senders: dict | None = None,
    table: tuple[str, str] = PRIMARY,
) -> DataFrame:
    """Profile, detect, explain, alert and audit one table (by default the orders); one result record.

    ``senders`` optionally maps channels to delivery functions of
    ``(subject, payload)``; their outcomes fill the result's channel map.
    """
    state = _state(spark, root, "monitor_table")
    tables = [_checked(spark, root, table, cfg)]
    profiles = mon.stored_profiles(spark, tables, cfg, state)
    runs = mon.run_checks(spark, tables, cfg, model=model, state=state, profiles=profiles)
    mon.write_side_effects(runs, cfg, state, warehouse(root).read_named(spark, "dq_audit_log"))
    if senders:
        mon.deliver_alerts(spark, state, senders, cfg.run_id)
    return mon.monitor_result(spark, runs, cfg, state)


def _sweep(
    spark: SparkSession, root: str, cfg: CheckConfig, write: bool, scope: str, model=None, senders: dict | None = None
) -> DataFrame:
    entries, tables = _registered(spark, root)
    audited = None
    state = _state(spark, root, scope) if write else None
    if state is not None:
        audit_log.ensure_audit_table(state.audit, warehouse(root).read_named(spark, "dq_audit_log"))
        done = mon.audited_for_run(spark, state, cfg.run_id)
        if done is not None:
            done_keys = {(r.dataset, r.table_name) for r in done.select("dataset", "table_name").distinct().collect()}
            tables = [t for t in tables if (t.dataset, t.table_name) not in done_keys]
            audited = done
    runs = mon.run_checks(spark, tables, cfg, model=model, state=state) if tables else None
    if state is not None and runs is not None:
        mon.write_side_effects(runs, cfg, state, None)
    if state is not None and senders:
        mon.deliver_alerts(spark, state, senders, cfg.run_id)
    rows = [(e.dataset, e.table_name, e.table_exists) for e in entries]
    return mon.sweep_status(spark, rows, runs, audited, cfg.run_id)


def monitor_tables(
    spark: SparkSession, root: str, cfg: CheckConfig = SWEEP, model=None, senders: dict | None = None
) -> DataFrame:
    """Daily sweep over the registry: explain, alert and audit each table with findings, once per run."""
    return _sweep(spark, root, cfg, write=True, scope="monitor_tables", model=model, senders=senders)


def monitor_cycle(
    spark: SparkSession,
    root: str,
    nights: tuple[date, ...] = (date(2027, 1, 1), date(2027, 1, 2)),
    model=None,
    senders: dict | None = None,
) -> DataFrame:
    """The sweep of successive nights at 06:30 UTC, each over the captures and audit rows that earlier nights wrote."""
    wh = warehouse(root)
    state = _state(spark, root, "monitor_cycle")
    cycle.start_state(spark, state, wh.read_named(spark, "dq_audit_log"), wh.read_named(spark, "schema_snapshots"))
    _, tables = _registered(spark, root)
    reports = []
    for night in nights:
        cfg = SWEEP.with_(run_time=datetime(night.year, night.month, night.day, 6, 30, tzinfo=UTC), as_of=night)
        reports.append(cycle.run_night(spark, tables, cfg, state, model, senders))
    return union_all(reports)


def monitor_catalog(
    spark: SparkSession, root: str, names: tuple[str, ...] | None = None, cfg: CheckConfig = SWEEP
) -> DataFrame:
    """Findings of any stored tables, registered or not (by default all), to show which ones need monitoring."""
    wh = warehouse(root)
    tables = {name: wh.read_named(spark, name) for name in names or wh.stored_names(spark)}
    return check_catalog(spark, tables, wh.read_named(spark, "monitored_tables"), cfg)


def quality_gate(spark: SparkSession, root: str, cfg: CheckConfig = SWEEP) -> DataFrame:
    """Pass or fail verdict of the sweep."""
    return mon.quality_gate(_sweep(spark, root, cfg, write=False, scope="quality_gate"))


def quality_gate_by_dataset(spark: SparkSession, root: str, cfg: CheckConfig = SWEEP) -> DataFrame:
    """The sweep's verdict per dataset."""
    return mon.quality_gate(_sweep(spark, root, cfg, write=False, scope="quality_gate"), by=["dataset"])


def audit_record(spark: SparkSession, root: str, cfg: CheckConfig = SWEEP) -> DataFrame:
    """Audit rows the sweep writes: one per table with findings."""
    _, tables = _registered(spark, root)
    return mon.audit_records(mon.run_checks(spark, tables, cfg), cfg)


def audit_append(spark: SparkSession, root: str, cfg: CheckConfig = SWEEP) -> DataFrame:
    """Append the sweep's audit rows to the audit log (each run once) and return the log."""
    state = _state(spark, root, "audit_append")
    audit_log.ensure_audit_table(state.audit, warehouse(root).read_named(spark, "dq_audit_log"))
    _, tables = _registered(spark, root)
    done = mon.audited_for_run(spark, state, cfg.run_id)
    if done is not None:
        keys = {(r.dataset, r.table_name) for r in done.select("dataset", "table_name").distinct().collect()}
        tables = [t for t in tables if (t.dataset, t.table_name) not in keys]
    if tables:
        audit_log.append_audit_records(state.audit, mon.audit_records(mon.run_checks(spark, tables, cfg), cfg))
    return audit_log.read_audit_table(state.audit, spark)


def monitor_backfill(
    spark: SparkSession, root: str, start: date = date(2026, 10, 1), end: date = DRIFT_AS_OF
) -> DataFrame:
    """Rebuild the audit history of the registered tables day by day (see ``plans.backfill``)."""
    from .plans.backfill import backfill_audit

    _, tables = _registered(spark, root)
    state = _state(spark, root, "monitor_backfill")
    rebuilt = backfill_audit(spark, tables, warehouse(root).read_named(spark, "schema_snapshots"), start, end, SWEEP)
    state.audit.replace(rebuilt)
    return audit_log.read_audit_table(state.audit, spark)


# --- requests ------------------------------------------------------------------------


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Parse and validate raw requests; rejected ones are quarantined with their reason."""
    state = _state(spark, root, "validate_requests")
    raw = warehouse(root).read_named(spark, "monitor_requests")
    checked = parse_requests(raw)
    rejected = checked.where(~F.col("valid")).join(raw, "request_id").select("request_id", "received_at", "body", "reason")
    state.quarantine.append_new(rejected, ["request_id"])
    return checked


def _served_requests(
    spark: SparkSession, root: str, scope: str, channels: tuple[str, ...], model, senders: dict | None
) -> tuple[mon.MonitorState, DataFrame, DataFrame]:
    """Check all valid requests, then explain, alert and audit those with findings, each once; returns state, requests and runs.

    The audit row comes last, so a rerun after a stop still writes and sends the alerts that are missing.
    """
    state = _state(spark, root, scope)
    wh = warehouse(root)
    raw = wh.read_named(spark, "monitor_requests")
    shared_dir(spark)
    # One row per request, read by every per-request rule: validate once and keep the result.
    checked = parse_requests(raw).join(raw.select("request_id", "received_at"), "request_id").checkpoint(eager=True)
    tables = req.request_tables(wh.existing(spark))
    runs = req.serve_requests(spark, checked.where("valid"), tables).checkpoint(eager=True)
    explained = mon.explain_runs(runs, req.REQ_KEYS, model, state.replies)
    state.outbox.append_new(req.request_alerts(explained, channels), ["request_id", "channel"])
    if senders:
        mon.deliver_alerts(spark, state, senders, key=["request_id"])
    audit_log.ensure_audit_table(state.audit, wh.read_named(spark, "dq_audit_log"))
    audit_log.append_audit_records(state.audit, req.request_audit_records(explained))
    return state, checked, runs


def monitor_requests(
    spark: SparkSession, root: str, channels: tuple[str, ...] = DEFAULT_CHANNELS, model=None, senders: dict | None = None
) -> DataFrame:
    """Check each valid request's table with its own lookback and bound; explain, alert and audit runs with findings.

    ``model`` writes explanations from a prompt, and ``senders`` deliver the alerts of their channel; both are
    called once per request, also over reruns.
    """
    _, checked, runs = _served_requests(spark, root, "monitor_requests", channels, model, senders)
    return req.request_results(checked, runs)


def request_alerts(
    spark: SparkSession, root: str, channels: tuple[str, ...] = DEFAULT_CHANNELS, model=None, senders: dict | None = None
) -> DataFrame:
    """The alerts of all requested checks with findings, one per request and channel, with what became of them."""
    state, _, _ = _served_requests(spark, root, "request_alerts", channels, model, senders)
    outbox = state.outbox.read(spark)
    if state.deliveries.exists(spark):
        outbox = alerts.apply_deliveries(outbox, state.deliveries.read(spark), ["request_id"])
    counts = ["anomaly_count", "critical_count"]
    return outbox.select("request_id", "channel", "dataset", "table_name", "run_id", *counts, "subject", "payload", "delivered")


# --- audit history ---------------------------------------------------------------------
# ``written_by`` names the monitoring job whose own log is read instead of the stored one.


def _log(spark: SparkSession, root: str, written_by: str | None) -> DataFrame:
    """The stored audit log, or with ``written_by`` the log that the job of that name keeps."""
    if written_by:
        return audit_log.read_audit_table(_state(spark, root, written_by).audit, spark)
    return warehouse(root).read_named(spark, "dq_audit_log")


def _runs(spark: SparkSession, root: str, written_by: str | None = None) -> DataFrame:
    return audit_log.audit_runs(_log(spark, root, written_by))


def _run_keys() -> list:
    return ["dataset", "table_name", "run_id", F.col("created_ts").alias("created_at")]


def report_summary(spark: SparkSession, root: str, written_by: str | None = None) -> DataFrame:
    """Per audit run: findings, critical findings and whether anything was found."""
    return history.report_summary(_runs(spark, root, written_by))


def anomaly_details(spark: SparkSession, root: str, written_by: str | None = None) -> DataFrame:
    """One row per finding of every audit run, in detection order."""
    return history.anomaly_details(_runs(spark, root, written_by))


def latest_reports(spark: SparkSession, root: str, written_by: str | None = None) -> DataFrame:
    """The newest audit run of every audited table and its run count."""
    return history.latest_reports(_runs(spark, root, written_by))


def recent_reports(
    spark: SparkSession,
    root: str,
    dataset: str = PRIMARY[0],
    table_name: str = PRIMARY[1],
    limit: int = 10,
    written_by: str | None = None,
) -> DataFrame:
    """The newest audit rows of one table, ranked from 1."""
    return history.recent_reports(_log(spark, root, written_by), dataset, table_name, limit)


def finding_counts_daily(spark: SparkSession, root: str, written_by: str | None = None) -> DataFrame:
    """Findings and runs per table, day, finding type and severity."""
    return history.finding_counts_daily(_runs(spark, root, written_by))


def finding_incidents(spark: SparkSession, root: str, written_by: str | None = None) -> DataFrame:
    """Findings that recur run after run as incidents with a start and an end, to tell new problems from known ones."""
    return history.finding_incidents(_log(spark, root, written_by))


def profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Changes of each column's mean, distinct count and missing share since the previous profiled run."""
    return history.profile_drift(warehouse(root).read_named(spark, "column_profiles"))


def history_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Column statistics of earlier runs that broke with the column's own history, such as a changed unit."""
    return history.history_anomalies(warehouse(root).read_named(spark, "column_profiles"))


def finding_root_cause(spark: SparkSession, root: str) -> DataFrame:
    """For each monitored column with many missing values, the segment of rows that best explains them."""
    found = [
        causes.missing_value_causes(df).select(F.lit(name).alias("table_name"), "*") for (_, name), df in warehouse(root).existing(spark).items()
    ]
    return union_all(found)


def publish_loads(spark: SparkSession, root: str) -> DataFrame:
    """Publish each day's load of orders that passes its checks and hold back the others; the verdict per load."""
    required = ("customer_id", "email", "status", "amount", "created_at")
    gate = LoadGate(_state(spark, root, "publish_loads").root, "ingested_at", required)
    return gate.run(_primary(spark, root)).drop("reason")


def customer_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of customer accounts that probably belong to one person."""
    shared_dir(spark)
    customers = warehouse(root).read_named(spark, "shop_customers")
    return linkage.duplicate_accounts(customers, "customer_id", "email", "full_name", "country")


def explain_rules(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-layout explanation of every audit run."""
    return explain.explain_rules(_runs(spark, root), _run_keys())


def explain_prompt(spark: SparkSession, root: str) -> DataFrame:
    """Language-model prompt for every audit run with findings."""
    return explain.explain_prompt(_runs(spark, root), _run_keys())


def explain_batch(spark: SparkSession, root: str, model=None) -> DataFrame:
    """Explanation per run: all-clear, the model's reply, or the fixed layout."""
    runs = _runs(spark, root).withColumn("created_at", F.col("created_ts"))
    keys = ["dataset", "table_name", "run_id", "created_at"]
    state = _state(spark, root, "explain_batch") if model is not None else None
    out = mon.explain_runs(runs.drop("llm_explanation"), keys, model, state.replies if state else None)
    return out.select(*keys, "explanation", "source")


def alert_chat_payload(spark: SparkSession, root: str) -> DataFrame:
    """Chat alert for every audit run with findings."""
    return alerts.alert_chat_payload(_runs(spark, root), _run_keys())


def alert_email_message(spark: SparkSession, root: str) -> DataFrame:
    """E-mail alert for every audit run with findings."""
    return alerts.alert_email_message(_runs(spark, root), _run_keys())


def alert_outbox(
    spark: SparkSession, root: str, channels: tuple[str, ...] = DEFAULT_CHANNELS, senders: dict | None = None
) -> DataFrame:
    """Write one outbox row per run with findings and channel; return the outbox with outcomes.

    With ``senders`` (channel to a function of ``(subject, payload)``), rows
    without a recorded outcome are delivered and their outcomes recorded.
    """
    state = _state(spark, root, "alert_outbox")
    runs = _runs(spark, root).withColumn("created_at", F.col("created_ts"))
    keys = ["dataset", "table_name", "run_id", "created_at"]
    rows = alerts.outbox_rows(runs, keys, list(channels))
    state.outbox.append_new(rows, [*keys, "channel"])
    if senders:
        mon.deliver_alerts(spark, state, senders)
    outbox = state.outbox.read(spark).select(*keys, "channel", "subject", "payload", "delivered")
    if state.deliveries.exists(spark):
        outbox = alerts.apply_deliveries(outbox, state.deliveries.read(spark), keys)
    return outbox


def alert_delivery(spark: SparkSession, root: str, channels: tuple[str, ...] = DEFAULT_CHANNELS) -> DataFrame:
    """Write the outcome of the recorded delivery attempts to each outbox row; return the delivery rate per channel."""
    wh = warehouse(root)
    state = _state(spark, root, "alert_delivery")
    keys = ["dataset", "table_name", "run_id", "created_at"]
    runs = _runs(spark, root).withColumn("created_at", F.col("created_ts"))
    attempts = wh.read_named(spark, "alert_attempts").withColumn("created_at", F.col("run_created_at"))
    state.outbox.replace(alerts.with_attempts(alerts.outbox_rows(runs, keys, list(channels)), attempts, keys))
    return alerts.delivery_rates(state.outbox.read(spark))


def record_deliveries(spark: SparkSession, root: str, outcomes: DataFrame, scope: str = "alert_outbox") -> None:
    """Record delivery outcomes (outbox key, channel, delivered) with the time they were recorded."""
    state = _state(spark, root, scope)
    state.deliveries.append(outcomes.withColumn("recorded_at", F.current_timestamp()))

