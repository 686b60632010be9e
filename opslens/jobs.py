"""One entry point per job: ``job(spark, base) -> DataFrame``.

``base`` is the folder holding the data set's tables (``<base>/<table>.parquet``).
Each function opens the tables it needs and calls the DataFrame-level function
that does the work; jobs that must write their result (rule counts, partitioned
scans, streams) write under the session's shared folder (``spark.checkpoint.dir``)
and return what they read back.

Run one from the command line with ``python -m opslens <job> <base> [<output>]``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.plans import anomalies as anomalies_plan
from opslens.plans import cost as cost_plan
from opslens.plans import dependencies as dependencies_plan
from opslens.plans import estimates as estimates_plan
from opslens.plans import failures as failures_plan
from opslens.plans import forecast as forecast_plan
from opslens.plans import profile as profile_plan
from opslens.plans import querylog as querylog_plan
from opslens.plans import results as results_plan
from opslens.plans import rules as rules_plan
from opslens.plans import tables as tables_plan
from opslens.plans import timeline as timeline_plan
from opslens.plans import schedule as schedule_plan
from opslens.plans import scoped as scoped_plan
from opslens.sources import csv_io, files
from opslens.streaming import events
from opslens.sources.catalog import dataset_catalog
from opslens.sources.tables import TableSet, scratch_path, table_path


def _rules(spark: SparkSession, base: str) -> DataFrame:
    return rules_plan.read_rule_items(spark, table_path(base, "rule_items"))


# --- data-quality rules -------------------------------------------------------


def dq_rule_counts(spark: SparkSession, base: str) -> DataFrame:
    """Total and flagged row counts of every rule over its whole table, written as a table."""
    counts = rules_plan.dq_rule_counts(spark, _rules(spark, base), base)
    out = scratch_path(spark, "dq_rule_counts")
    counts.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dq_rule_counts_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Daily rule counts, written partitioned by business date; failed rules go to a side table."""
    counts, failed = rules_plan.dq_rule_counts_by_date(spark, _rules(spark, base), base)
    out = scratch_path(spark, "dq_rule_counts_by_date")
    rules_plan.write_daily_counts(counts, f"{out}/counts")
    failed.write.mode("overwrite").parquet(f"{out}/failed_rules")
    return spark.read.parquet(f"{out}/counts").select(
        "business_date", "ID", "Location", "total_count", "dq_count"
    )


def dq_rule_counts_incremental(spark: SparkSession, base: str, late_window_days: int = 7) -> DataFrame:
    """Daily counts kept current incrementally: a full count, then only the dates late postings touched.

    The first pass counts every date as the ledger stood before the last
    ``late_window_days`` of postings; the refresh recounts just the business
    dates with rows posted since then and overwrites only those partitions.
    """
    ledger = TableSet(spark, base)("ledger_entries")
    last_posting = ledger.agg(F.max("posted_at")).first()[0]
    since = last_posting - dt.timedelta(days=late_window_days)
    out = scratch_path(spark, "dq_rule_counts_incremental")
    rules = _rules(spark, base)
    # Rows without a posting time count as already there.
    before = {"ledger_entries": ledger.where((F.col("posted_at") < F.lit(since)) | F.col("posted_at").isNull())}
    counts, _ = rules_plan.dq_rule_counts_by_date(spark, rules, base, tables=before)
    rules_plan.write_daily_counts(counts, out)
    rules_plan.refresh_daily_counts(spark, rules, base, out, rules_plan.changed_dates(ledger, since))
    return spark.read.parquet(out).select("business_date", "ID", "Location", "total_count", "dq_count")


def dq_flagged_entries(spark: SparkSession, base: str) -> DataFrame:
    """The ledger entries each rule flags, as a sorted CSV report with a header; failed rules go to a side table."""
    report, failed = rules_plan.flagged_entries(spark, _rules(spark, base), base)
    out = scratch_path(spark, "dq_flagged_entries")
    csv_io.write_csv(report, f"{out}/report")
    failed.write.parquet(f"{out}/failed_rules")
    return csv_io.read_csv(spark, f"{out}/report", report.schema).orderBy("ID", "business_date", "entry_id")


def expand_rule_templates(spark: SparkSession, base: str) -> DataFrame:
    return rules_plan.expand_rule_templates(_rules(spark, base))


def fill_known_placeholders(spark: SparkSession, base: str) -> DataFrame:
    return rules_plan.fill_known_placeholders(_rules(spark, base))


def fill_static_placeholders(spark: SparkSession, base: str) -> DataFrame:
    return rules_plan.fill_static_placeholders(_rules(spark, base))


def run_count_queries(spark: SparkSession, base: str) -> DataFrame:
    rules = _rules(spark, base)
    rules_plan.register_tables(spark, base, [r["ITEM_NAME"] for r in rules.select("ITEM_NAME").distinct().collect()])
    return rules_plan.run_count_queries(spark, rules_plan.count_query_catalog(rules))


def run_query_pairs(spark: SparkSession, base: str) -> DataFrame:
    rules = _rules(spark, base)
    rules_plan.register_tables(spark, base, [r["ITEM_NAME"] for r in rules.select("ITEM_NAME").distinct().collect()])
    return rules_plan.run_query_pairs(spark, rules_plan.query_pair_catalog(rules))


def validate_rule_items(spark: SparkSession, base: str) -> DataFrame:
    return rules_plan.validate_rule_items(_rules(spark, base), dataset_catalog(spark, base))


# --- job cost ----------------------------------------------------------------


def flatten_usage(spark: SparkSession, base: str) -> DataFrame:
    return cost_plan.flatten_usage(TableSet(spark, base)("billing_usage"))


def job_compute_usage(spark: SparkSession, base: str) -> DataFrame:
    return cost_plan.job_compute_usage(TableSet(spark, base)("billing_usage"))


def tagged_original_usage(spark: SparkSession, base: str) -> DataFrame:
    return cost_plan.tagged_original_usage(TableSet(spark, base)("billing_usage"))


def price_usage(spark: SparkSession, base: str) -> DataFrame:
    t = TableSet(spark, base)
    return cost_plan.price_usage(t("billing_usage"), t("list_prices"))


def cost_breakdown(spark: SparkSession, base: str) -> DataFrame:
    t = TableSet(spark, base)
    return cost_plan.cost_breakdown(t("billing_usage"), t("list_prices"))


def run_cost_report(spark: SparkSession, base: str) -> DataFrame:
    t = TableSet(spark, base)
    return cost_plan.run_cost_report(t("billing_usage"), t("list_prices"), t("run_timeline"))


def config_cost_comparison(spark: SparkSession, base: str) -> DataFrame:
    t = TableSet(spark, base)
    return cost_plan.config_cost_comparison(t("billing_usage"), t("list_prices"), t("run_timeline"))


def usage_statement(spark: SparkSession, base: str) -> DataFrame:
    return cost_plan.usage_statement(TableSet(spark, base)("billing_usage"))


def rate_card_cost(spark: SparkSession, base: str) -> DataFrame:
    return cost_plan.rate_card_cost(TableSet(spark, base)("billing_usage"))


def unpriced_usage(spark: SparkSession, base: str) -> DataFrame:
    t = TableSet(spark, base)
    return cost_plan.unpriced_usage(t("billing_usage"), t("list_prices"))


def price_list_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Where each SKU's USD price list has gaps or overlaps, or misses its usage before, after or entirely."""
    t = TableSet(spark, base)
    return cost_plan.price_list_gaps(t("billing_usage"), t("list_prices"))


def double_priced_usage(spark: SparkSession, base: str) -> DataFrame:
    t = TableSet(spark, base)
    return cost_plan.double_priced_usage(t("billing_usage"), t("list_prices"))


def usage_corrections_by_run(spark: SparkSession, base: str) -> DataFrame:
    return cost_plan.usage_corrections_by_run(TableSet(spark, base)("billing_usage"))


def duplicate_usage_records(spark: SparkSession, base: str) -> DataFrame:
    return cost_plan.duplicate_usage_records(TableSet(spark, base)("billing_usage"))


def late_usage_records(spark: SparkSession, base: str) -> DataFrame:
    return cost_plan.late_usage_records(TableSet(spark, base)("billing_usage"))


def usage_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    """Robust z-score of every run's hourly job usage against all hours of its job."""
    hourly = anomalies_plan.hourly_run_usage(TableSet(spark, base)("billing_usage"))
    out = scratch_path(spark, "usage_hourly")
    hourly.write.mode("overwrite").parquet(out)
    return anomalies_plan.score_hourly_usage(spark.read.parquet(out))


def run_cost_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Robust z-score of every run's priced job compute cost against all priced runs of its job."""
    t = TableSet(spark, base)
    out = scratch_path(spark, "run_costs")
    cost_plan.run_costs(t("billing_usage"), t("list_prices")).write.mode("overwrite").parquet(out)
    return anomalies_plan.run_cost_anomalies(spark.read.parquet(out))


def run_failure_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Every job run with a learned chance of failure; runs of the last 30 days are held out."""
    t = TableSet(spark, base)
    return failures_plan.run_failure_classifier(t("run_timeline"), t("run_specs"))


def job_reliability(spark: SparkSession, base: str) -> DataFrame:
    return cost_plan.job_reliability(TableSet(spark, base)("run_timeline"))


def cost_per_successful_run(spark: SparkSession, base: str) -> DataFrame:
    t = TableSet(spark, base)
    return cost_plan.cost_per_successful_run(t("billing_usage"), t("list_prices"), t("run_timeline"))


def node_type_cost_share(spark: SparkSession, base: str) -> DataFrame:
    t = TableSet(spark, base)
    return cost_plan.node_type_cost_share(t("billing_usage"), t("list_prices"))


def run_busy_seconds(spark: SparkSession, base: str) -> DataFrame:
    return cost_plan.run_busy_seconds(TableSet(spark, base)("run_timeline"))


def run_durations(spark: SparkSession, base: str) -> DataFrame:
    return cost_plan.run_durations(TableSet(spark, base)("run_timeline"))


def latest_run_state(spark: SparkSession, base: str) -> DataFrame:
    return cost_plan.latest_run_state(TableSet(spark, base)("run_timeline"))


def top_cost_runs(spark: SparkSession, base: str) -> DataFrame:
    t = TableSet(spark, base)
    return cost_plan.top_cost_runs(t("billing_usage"), t("list_prices"))


def daily_cost_by_sku(spark: SparkSession, base: str) -> DataFrame:
    t = TableSet(spark, base)
    return cost_plan.daily_cost_by_sku(t("billing_usage"), t("list_prices"))


def job_cost_by_month(spark: SparkSession, base: str) -> DataFrame:
    t = TableSet(spark, base)
    return cost_plan.job_cost_by_month(t("billing_usage"), t("list_prices"))


def approx_distinct_runs_by_sku_day(spark: SparkSession, base: str) -> DataFrame:
    return cost_plan.approx_distinct_runs_by_sku_day(TableSet(spark, base)("billing_usage"))


def approx_run_cost_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = TableSet(spark, base)
    return cost_plan.approx_run_cost_quantiles(t("billing_usage"), t("list_prices"))


def team_chargeback(spark: SparkSession, base: str) -> DataFrame:
    """Each month's whole net cost charged to teams: their tagged usage plus a share of the untagged."""
    t = TableSet(spark, base)
    return cost_plan.team_chargeback(t("billing_usage"), t("list_prices"))


# --- when runs were active ---------------------------------------------------


def run_timeline_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Stretches missing from the middle of each run's timeline, and those where its periods overlap."""
    return timeline_plan.run_timeline_anomalies(TableSet(spark, base)("run_timeline"))


def peak_concurrent_runs(spark: SparkSession, base: str) -> DataFrame:
    """The most runs active at one moment, per workspace and day, to size pools and quotas."""
    return timeline_plan.peak_concurrent_runs(TableSet(spark, base)("run_timeline"))


def run_billing_audit(spark: SparkSession, base: str) -> DataFrame:
    """Runs billed without a timeline, never billed, or billed while they weren't active."""
    t = TableSet(spark, base)
    return timeline_plan.run_billing_audit(t("billing_usage"), t("run_timeline"))


# --- run schedules -----------------------------------------------------------


def _recent(spark: SparkSession, base: str) -> DataFrame:
    return schedule_plan.recent_completed_runs(TableSet(spark, base)("batch_runs"))


def recent_completed_runs(spark: SparkSession, base: str) -> DataFrame:
    return _recent(spark, base)


def round_to_slot(spark: SparkSession, base: str) -> DataFrame:
    return schedule_plan.round_to_slot(TableSet(spark, base)("batch_runs"))


def usual_start(spark: SparkSession, base: str) -> DataFrame:
    return schedule_plan.usual_start(_recent(spark, base))


def median_duration(spark: SparkSession, base: str) -> DataFrame:
    return schedule_plan.median_duration(_recent(spark, base))


def usual_schedule(spark: SparkSession, base: str) -> DataFrame:
    return schedule_plan.usual_schedule(_recent(spark, base))


def usual_schedule_text(spark: SparkSession, base: str) -> DataFrame:
    return schedule_plan.usual_schedule_text(_recent(spark, base))


def format_duration(spark: SparkSession, base: str) -> DataFrame:
    return schedule_plan.format_duration(TableSet(spark, base)("batch_runs"))


def run_schedule_deviation(spark: SparkSession, base: str) -> DataFrame:
    return schedule_plan.run_schedule_deviation(_recent(spark, base))


def long_running_runs(spark: SparkSession, base: str) -> DataFrame:
    return schedule_plan.long_running_runs(_recent(spark, base))


def approx_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return schedule_plan.approx_duration_quantiles(TableSet(spark, base)("batch_runs"))


def run_duration_forecast(spark: SparkSession, base: str) -> DataFrame:
    return forecast_plan.run_duration_forecast(TableSet(spark, base)("batch_runs"))


# --- rule results: reconciliation and trends ---------------------------------


def _results(spark: SparkSession, base: str) -> DataFrame:
    return TableSet(spark, base)("dq_results")


def side_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return results_plan.side_row_counts(_results(spark, base))


def align_rule_results(spark: SparkSession, base: str) -> DataFrame:
    return results_plan.align_rule_results(_results(spark, base))


def reconcile_rule_results(spark: SparkSession, base: str) -> DataFrame:
    return results_plan.reconcile_rule_results(_results(spark, base))


def cell_diff(spark: SparkSession, base: str) -> DataFrame:
    return results_plan.cell_diff(_results(spark, base))


def compare_exact(spark: SparkSession, base: str) -> DataFrame:
    return results_plan.compare_exact(_results(spark, base))


def compare_any_column_order(spark: SparkSession, base: str) -> DataFrame:
    return results_plan.compare_any_column_order(_results(spark, base))


def unmatched_rows(spark: SparkSession, base: str) -> DataFrame:
    return results_plan.unmatched_rows(_results(spark, base))


def multiset_diff(spark: SparkSession, base: str) -> DataFrame:
    return results_plan.multiset_diff(_results(spark, base))


def compare_slices(spark: SparkSession, base: str) -> DataFrame:
    return results_plan.compare_slices(_results(spark, base))


def dq_rule_trend(spark: SparkSession, base: str) -> DataFrame:
    return results_plan.dq_rule_trend(_results(spark, base))


def dq_result_drift(spark: SparkSession, base: str) -> DataFrame:
    return results_plan.dq_result_drift(_results(spark, base))


def rule_result_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per rule and location: each system's latest result date and the lag between them."""
    return results_plan.rule_result_freshness(_results(spark, base))


def rule_flag_rate_shift(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a rule flags far more or fewer rows of a location than it usually does."""
    return results_plan.rule_flag_rate_shift(_results(spark, base))


# --- query-log analytics -----------------------------------------------------


def _log(spark: SparkSession, base: str) -> DataFrame:
    return TableSet(spark, base)("query_log")


def query_tables(spark: SparkSession, base: str) -> DataFrame:
    return querylog_plan.query_tables(_log(spark, base))


def query_partition_filters(spark: SparkSession, base: str) -> DataFrame:
    return querylog_plan.query_partition_filters(_log(spark, base))


def query_table_aliases(spark: SparkSession, base: str) -> DataFrame:
    return querylog_plan.query_table_aliases(_log(spark, base))


def query_watched_columns(spark: SparkSession, base: str) -> DataFrame:
    return querylog_plan.query_watched_columns(_log(spark, base))


def query_column_lineage(spark: SparkSession, base: str) -> DataFrame:
    return querylog_plan.query_column_lineage(_log(spark, base), dataset_catalog(spark, base))


def table_query_popularity(spark: SparkSession, base: str) -> DataFrame:
    return querylog_plan.table_query_popularity(_log(spark, base))


def table_lineage_closure(spark: SparkSession, base: str) -> DataFrame:
    return querylog_plan.table_lineage_closure(_log(spark, base))


def statement_shapes(spark: SparkSession, base: str) -> DataFrame:
    """Which kinds of statement, whatever their literals and layout, take the most time and fail most."""
    return querylog_plan.statement_shapes(_log(spark, base))


def _scoped_runs(spark: SparkSession, base: str, brief: bool = False) -> tuple[DataFrame, DataFrame]:
    t = TableSet(spark, base)
    out = scratch_path(spark, "run_scoped_queries")
    return scoped_plan.run_scoped_queries(spark, t("query_log"), {"ledger_entries": t("ledger_entries")}, out, brief=brief)


def run_scoped_queries(spark: SparkSession, base: str) -> DataFrame:
    """Every logged statement re-run on its own date and location of the ledger; full result rows as JSON."""
    return _scoped_runs(spark, base)[0]


def statement_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user and table: logged statements re-run on their own partition that succeed, fail and return rows."""
    results, statements = _scoped_runs(spark, base, brief=True)
    return scoped_plan.statement_outcome_summary(TableSet(spark, base)("query_log"), statements, results)


# --- dependency manifests ----------------------------------------------------


def _inventory(spark: SparkSession, base: str) -> DataFrame:
    return dependencies_plan.dependency_inventory(TableSet(spark, base)("manifests"))


def dependency_inventory(spark: SparkSession, base: str) -> DataFrame:
    """The inventory, also written as CSV with a header under the shared folder."""
    inventory = _inventory(spark, base)
    out = scratch_path(spark, "dependency_inventory")
    csv_io.write_csv(inventory, out)
    return csv_io.read_csv(spark, out, dependencies_plan.INVENTORY_SCHEMA)


def dependency_popularity(spark: SparkSession, base: str) -> DataFrame:
    return dependencies_plan.dependency_popularity(_inventory(spark, base))


def dependency_constraint_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return dependencies_plan.dependency_constraint_conflicts(_inventory(spark, base))


def dependency_closure(spark: SparkSession, base: str) -> DataFrame:
    return dependencies_plan.dependency_closure(_inventory(spark, base))


def dependency_compatibility(spark: SparkSession, base: str) -> DataFrame:
    """Whether each declared dependency supports Python 3.10, by the requirement its own repository declares."""
    manifests = TableSet(spark, base)("manifests")
    packages = dependencies_plan.package_python_requirements(manifests)
    return dependencies_plan.dependency_compatibility(dependencies_plan.dependency_inventory(manifests), packages)


def repository_release_waves(spark: SparkSession, base: str) -> DataFrame:
    """In which order repositories can be released, and which ones depend on each other in a circle."""
    return dependencies_plan.repository_release_waves(TableSet(spark, base)("manifests"))


# --- sources and sinks -------------------------------------------------------

LEDGER_PARTITIONS = ["business_date", "business_group_location"]


def scan_ledger_partition(spark: SparkSession, base: str) -> DataFrame:
    """Store the ledger partitioned by date and location, then read one date and location."""
    ledger = TableSet(spark, base)("ledger_entries")
    out = scratch_path(spark, "ledger_by_partition")
    files.write_partitioned(ledger, out, LEDGER_PARTITIONS)
    part = files.scan_partition(
        spark, out, ledger.schema, business_date=dt.date(2026, 10, 15), business_group_location="NORTH_HUB"
    )
    return part.select("entry_id", "business_date", "business_group_location", "status", "amount")


def read_query_catalog_csv(spark: SparkSession, base: str) -> DataFrame:
    """Round-trip ``(query_id, statement_text)`` of the query log through a headed CSV file."""
    catalog = TableSet(spark, base)("query_log").select("query_id", "statement_text")
    out = scratch_path(spark, "query_catalog_csv")
    csv_io.write_csv(catalog, out)
    return csv_io.read_csv(spark, out, "query_id bigint, statement_text string")


# --- message streams ---------------------------------------------------------


def _table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table as a stream, whether it is stored as one file or as a folder of part files.

    Spark streams a single file only if its path is a pattern, which this one's ending makes it.
    """
    path = table_path(base, name)
    return events.message_stream(spark, f"{path[:-1]}[{path[-1]}]", TableSet(spark, base)(name).schema)


def _messages_stream(spark: SparkSession, base: str) -> DataFrame:
    return _table_stream(spark, base, "messages")


def publish_events(spark: SparkSession, base: str) -> DataFrame:
    """Publish the first snapshot of rule results as JSON text messages and read them back."""
    rows = results_plan.snapshot(TableSet(spark, base)("dq_results"), "table1")
    sink = scratch_path(spark, "published_events")
    events.publish_events(rows, sink)
    return events.read_published(spark, sink)


def consume_events(spark: SparkSession, base: str) -> DataFrame:
    """Consume the message stream from the earliest position into a sink; every delivery once."""
    work = scratch_path(spark, "consume_events")
    events.run_to_sink(events.decoded(_messages_stream(spark, base)), f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")


def message_dedup_stream(spark: SparkSession, base: str) -> DataFrame:
    """Consume the message stream keeping one row per partition and offset."""
    work = scratch_path(spark, "message_dedup_stream")
    deduped = events.dedup_deliveries(_messages_stream(spark, base)).select(
        "partition_id", "offset", "enqueued_time", F.col("value").cast("string").alias("body")
    )
    events.run_to_sink(deduped, f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")


def stream_message_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hourly deliveries, distinct messages and bytes per partition over the message stream."""
    work = scratch_path(spark, "stream_message_counts")
    events.write_batches(_messages_stream(spark, base), events.hourly_partials, f"{work}/partials", f"{work}/checkpoint")
    return events.stream_message_counts(spark, f"{work}/partials")


def message_event_counts(spark: SparkSession, base: str) -> DataFrame:
    return events.message_event_counts(TableSet(spark, base)("messages"))


def stream_run_status(spark: SparkSession, base: str) -> DataFrame:
    """Each run's latest event from the message stream; unreadable messages go to a side table."""
    work = scratch_path(spark, "stream_run_status")
    events.write_batches(_messages_stream(spark, base), events.run_events, f"{work}/parsed", f"{work}/checkpoint")
    # A copy may arrive in a later batch than its first delivery.
    parsed = spark.read.parquet(f"{work}/parsed").dropDuplicates(["partition_id", "offset"])
    parsed.where(F.col("run_id").isNull()).select("partition_id", "offset").write.parquet(f"{work}/unreadable")
    return events.run_status(parsed)


def stream_usage_net_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Net billed quantity per run over the billing ledger read as a stream, records counted once."""
    usage = _table_stream(spark, base, "billing_usage")
    work = scratch_path(spark, "stream_usage_net_by_run")
    events.write_updates(events.net_usage_updates(usage), f"{work}/updates", f"{work}/checkpoint")
    return events.latest_updates(spark, f"{work}/updates", "run_id").select("run_id", "records", "net_qty")


# --- cost estimates from run documents ---------------------------------------


def parse_run_specs(spark: SparkSession, base: str) -> DataFrame:
    return estimates_plan.parse_run_specs(TableSet(spark, base)("run_specs"))


def _runs(spark: SparkSession, base: str) -> DataFrame:
    """Parsed run documents, written once: the estimate jobs read them several times, JSON parsing is costly."""
    out = scratch_path(spark, "parsed_run_specs")
    parse_run_specs(spark, base).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def resolve_vm_price(spark: SparkSession, base: str) -> DataFrame:
    sizes = _runs(spark, base).select(F.col("node_type").alias("vm_size"))
    return estimates_plan.resolve_vm_price(sizes, TableSet(spark, base)("vm_offers"))


def usage_in_run_window(spark: SparkSession, base: str) -> DataFrame:
    return estimates_plan.usage_in_run_window(_runs(spark, base), TableSet(spark, base)("billing_usage"))


def usage_totals(spark: SparkSession, base: str) -> DataFrame:
    return estimates_plan.usage_totals(_runs(spark, base), TableSet(spark, base)("billing_usage"))


def estimate_run_cost(spark: SparkSession, base: str) -> DataFrame:
    t = TableSet(spark, base)
    return estimates_plan.estimate_run_cost(_runs(spark, base), t("billing_usage"), t("vm_offers"))


def spot_savings(spark: SparkSession, base: str) -> DataFrame:
    return estimates_plan.spot_savings(_runs(spark, base), TableSet(spark, base)("vm_offers"))


# --- general table operations ------------------------------------------------


def grouped_total(spark: SparkSession, base: str) -> DataFrame:
    """Posted amounts above 100 summed per location: the grouped-sum timing workload."""
    ledger = TableSet(spark, base)("ledger_entries")
    return tables_plan.grouped_total(ledger, "business_group_location", "amount", above=100, name="total_amount")


def ledger_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing, blank, extreme and dominant values of every ledger column, for authors of rules."""
    return profile_plan.column_profile(TableSet(spark, base)("ledger_entries"))
