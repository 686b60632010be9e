"""Job cost: billing usage priced against time-valid list prices, per run, job, SKU and month.

Inputs are a billing ledger (one row per hourly usage record, nested metadata,
tags, and correction records), a price list valid over periods (NULL end means
open), and a run timeline (several periods per run, the final state on the last).

Plan shape, everywhere in this module:

* filters on product, usage type and unit reach the Parquet scan;
* nested fields are read by path, so only the used leaves are read;
* the price list is broadcast after a size check (it grows with SKUs and
  periods, not with usage) and joined on SKU plus a validity range;
* aggregation happens before joins to the timeline (one row per run), so
  joins never fan out usage rows;
* de-duplication of redelivered records is a group by record, which spreads a
  hot job or run over many tasks; partial aggregation runs map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.clock import utc_day
from opslens.operators.intervals import valid_at

RUN_KEYS = ["workspace_id", "job_id", "run_id"]
BREAKDOWN_KEYS = ["workspace_id", "job_id", "run_id", "node_type", "is_accelerated", "sku_name"]


def _tag(tags: str, key: str) -> Column:
    return F.try_element_at(F.col(tags), F.lit(key))


def flatten_usage(usage: DataFrame, config_tag: str = "config_test") -> DataFrame:
    """Lift job, run, node type, accelerated flag, run-as identity and configuration tag to columns."""
    return usage.select(
        "record_id",
        "workspace_id",
        "sku_name",
        "usage_start_time",
        "usage_quantity",
        "record_type",
        F.col("usage_metadata.job_id").alias("job_id"),
        F.col("usage_metadata.job_run_id").alias("run_id"),
        F.col("usage_metadata.node_type").alias("node_type"),
        F.col("usage_metadata.product_features.is_accelerated").alias("is_accelerated"),
        F.col("identity_metadata.run_as").alias("run_as"),
        _tag("custom_tags", config_tag).alias("config_name"),
    )


def _job_compute(usage: DataFrame, run_ids: list[str] | None = None) -> DataFrame:
    kept = usage.where((F.col("billing_origin_product") == "JOBS") & (F.col("usage_type") == "COMPUTE_TIME"))
    if run_ids is not None:
        kept = kept.where(F.col("usage_metadata.job_run_id").isin(run_ids))
    return kept


def job_compute_usage(usage: DataFrame, run_ids: list[str] | None = None) -> DataFrame:
    """Usage records of job compute time (all runs when ``run_ids`` is None), repeats kept."""
    return flatten_usage(_job_compute(usage, run_ids)).select(
        "record_id",
        "workspace_id",
        "sku_name",
        "usage_start_time",
        "usage_quantity",
        "job_id",
        "run_id",
        "node_type",
        "is_accelerated",
    )


def tagged_original_usage(usage: DataFrame, tag: str = "config_test") -> DataFrame:
    """Gross original, non-serverless job compute usage that carries configuration tag ``tag``."""
    flat = flatten_usage(_job_compute(usage), config_tag=tag)
    return flat.where(
        F.col("config_name").isNotNull()
        & ~F.col("sku_name").contains("SERVERLESS")
        & (F.col("record_type") == "ORIGINAL")
        & (F.col("usage_quantity") > 0)
    ).select(
        "record_id",
        "workspace_id",
        "job_id",
        "run_id",
        "config_name",
        "node_type",
        "is_accelerated",
        "sku_name",
        "usage_quantity",
    )


def currency_prices(prices: DataFrame, currency: str = "USD") -> DataFrame:
    """``(_p_sku, _p_start, _p_end, unit_price)`` of one currency, ready to join."""
    return prices.where(F.col("currency_code") == currency).select(
        F.col("sku_name").alias("_p_sku"),
        F.col("price_start_time").alias("_p_start"),
        F.col("price_end_time").alias("_p_end"),
        F.col("pricing.default").alias("unit_price"),
    )


def attach_prices(
    facts: DataFrame, prices: DataFrame, currency: str = "USD", end_inclusive: bool = True
) -> DataFrame:
    """Left interval join: each fact to every price row of its SKU valid at ``usage_start_time``.

    Both ends are inclusive by default, so a record at a changeover instant
    matches two price rows and appears twice. ``usage_usd`` is the exact product
    quantity x price; unmatched facts stay once with NULL price.
    """
    p = currency_prices(prices, currency)
    cond = (F.col("sku_name") == F.col("_p_sku")) & valid_at(
        F.col("usage_start_time"), F.col("_p_start"), F.col("_p_end"), end_inclusive
    )
    joined = facts.join(p, cond, "left")
    return joined.withColumn("usage_usd", F.col("usage_quantity") * F.col("unit_price"))


def priced_job_usage(usage: DataFrame, prices: DataFrame, currency: str = "USD") -> DataFrame:
    """Flattened job compute usage with ``unit_price`` and ``usage_usd`` (and the price period)."""
    return attach_prices(flatten_usage(_job_compute(usage)), prices, currency)


def price_usage(usage: DataFrame, prices: DataFrame, currency: str = "USD") -> DataFrame:
    return priced_job_usage(usage, prices, currency).select(
        "record_id", "sku_name", "usage_start_time", "usage_quantity", "unit_price", "usage_usd"
    )


def _breakdown(priced: DataFrame, keys: list[str], usd: str = "usage_usd", qty: str = "usage_quantity") -> DataFrame:
    return priced.groupBy(*keys).agg(
        F.min("run_as").alias("run_as"),
        F.sum(usd).alias(usd),
        F.sum(qty).alias(qty),
    )


def cost_breakdown(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Priced job usage summed per run, node type, accelerated flag and SKU (NULLs form groups).

    ``run_as`` is the least non-NULL identity of the group.
    """
    return _breakdown(priced_job_usage(usage, prices), BREAKDOWN_KEYS).select(
        *BREAKDOWN_KEYS, "run_as", "usage_usd", "usage_quantity"
    )


def run_timeline_summary(timeline: DataFrame, keys: list[str] = RUN_KEYS) -> DataFrame:
    """Per run: first start, last end, summed whole seconds per period, and final state.

    The summed seconds count every row (repeats and overlaps again, gaps not).
    The final state is that of the latest-ending period with a state, ties going
    to the greatest text; NULL when no period has one.
    """
    secs = F.expr("(unix_micros(period_end_time) - unix_micros(period_start_time)) div 1000000")
    last_state = F.max(
        F.when(F.col("result_state").isNotNull(), F.struct(F.col("period_end_time"), F.col("result_state")))
    )
    return timeline.groupBy(*keys).agg(
        F.min("period_start_time").alias("run_start_time"),
        F.max("period_end_time").alias("run_end_time"),
        F.sum(secs).cast("bigint").alias("execution_duration_seconds"),
        last_state["result_state"].alias("result_state"),
    )


def run_durations(timeline: DataFrame) -> DataFrame:
    return run_timeline_summary(timeline).select(
        *RUN_KEYS, "run_start_time", "run_end_time", "execution_duration_seconds"
    )


def latest_run_state(timeline: DataFrame) -> DataFrame:
    last_state = F.max(
        F.when(F.col("result_state").isNotNull(), F.struct(F.col("period_end_time"), F.col("result_state")))
    )
    return timeline.groupBy(*RUN_KEYS).agg(last_state["result_state"].alias("result_state"))


def attach_run_timeline(costs: DataFrame, summary: DataFrame, keys: list[str] = RUN_KEYS) -> DataFrame:
    """Left equi-join of per-run rows with a per-run timeline summary; NULL keys match nothing."""
    return costs.join(summary, keys, "left")


def run_total_cost(breakdown: DataFrame, value: str = "usage_usd", keys: list[str] = RUN_KEYS) -> DataFrame:
    """Adds ``total_run_usd``: the run's total repeated on each of its breakdown rows (a few rows per run)."""
    return breakdown.withColumn("total_run_usd", F.sum(value).over(Window.partitionBy(*keys)))


def run_record_count(breakdown: DataFrame, keys: list[str] = RUN_KEYS) -> DataFrame:
    """Adds ``raw_record_count``: the number of breakdown rows of the run."""
    return breakdown.withColumn("raw_record_count", F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def run_cost_report(usage: DataFrame, prices: DataFrame, timeline: DataFrame) -> DataFrame:
    """Cost breakdown per run with the run's start, end, execution seconds, final state and total.

    Usage is aggregated to one row per breakdown key before it meets the
    timeline, and the timeline to one row per run, so the join never fans out.
    """
    breakdown = cost_breakdown(usage, prices)
    return (
        run_total_cost(attach_run_timeline(breakdown, run_timeline_summary(timeline)))
        .select(
            *BREAKDOWN_KEYS,
            "run_as",
            "usage_usd",
            "usage_quantity",
            "run_start_time",
            "run_end_time",
            "execution_duration_seconds",
            "result_state",
            "total_run_usd",
        )
        .orderBy(F.col("is_accelerated").desc(), F.col("node_type").asc(), F.col("run_start_time").asc())
    )


def config_cost_comparison(
    usage: DataFrame,
    prices: DataFrame,
    timeline: DataFrame,
    usage_tag: str = "config_test",
    timeline_tag: str = "config_name",
) -> DataFrame:
    """Cost, units, duration, cost per hour and final state per configuration breakdown row.

    Usage side: gross original job compute usage tagged ``usage_tag``; timeline
    side: runs grouped also by tag ``timeline_tag``; joined on run and tag text.
    """
    keys = [*RUN_KEYS, "config_name", "node_type", "is_accelerated", "sku_name"]
    flat = flatten_usage(_job_compute(usage), config_tag=usage_tag).where(
        F.col("config_name").isNotNull()
        & ~F.col("sku_name").contains("SERVERLESS")
        & (F.col("record_type") == "ORIGINAL")
        & (F.col("usage_quantity") > 0)
    )
    sums = attach_prices(flat, prices).groupBy(*keys).agg(
        F.sum("usage_usd").alias("total_usd"), F.sum("usage_quantity").alias("total_dbus")
    )
    timeline_summary = run_timeline_summary(
        timeline.withColumn("config_name", _tag("custom_tags", timeline_tag)), [*RUN_KEYS, "config_name"]
    )
    secs = F.col("execution_duration_seconds")
    joined = run_record_count(attach_run_timeline(sums, timeline_summary, [*RUN_KEYS, "config_name"]))
    return (
        joined.select(
            *keys,
            "total_usd",
            "total_dbus",
            (secs / F.lit(60.0)).alias("duration_minutes"),
            F.when(
                secs.isNotNull() & (secs != 0) & F.col("total_usd").isNotNull(),
                F.col("total_usd").cast("double") / (secs / F.lit(3600.0)),
            ).alias("usd_per_hour"),
            "result_state",
            "raw_record_count",
            secs.alias("_secs"),
        )
        .orderBy(F.col("config_name").asc(), F.col("_secs").asc())
        .drop("_secs")
    )


def usage_statement(usage: DataFrame, unit: str = "DBU", run_ids: list[str] | None = None) -> DataFrame:
    """Ledger lines of one billing unit with non-zero quantity (corrections stay), per run with its total."""
    lines = usage.where(
        (F.col("usage_unit") == unit)
        & (F.col("usage_quantity") != 0)
        & F.col("usage_metadata.job_run_id").isNotNull()
    )
    if run_ids is not None:
        lines = lines.where(F.col("usage_metadata.job_run_id").isin(run_ids))
    job_type = _tag("custom_tags", "job_type")
    statement = lines.select(
        F.col("usage_metadata.job_run_id").alias("run_id"),
        "usage_start_time",
        "usage_end_time",
        "sku_name",
        F.col("usage_quantity").alias("dbu"),
        F.col("usage_metadata.job_id").alias("job_id"),
        F.col("usage_metadata.run_name").alias("run_name"),
        F.when(job_type.isNull() | (job_type == ""), F.lit("N/A")).otherwise(job_type).alias("job_type"),
        "cloud",
    )
    # Run totals by a partially aggregated group by, not a window: a run with a large share of
    # the lines would otherwise be buffered in one task. One row per run comes back by a join.
    totals = statement.groupBy("run_id").agg(F.sum("dbu").alias("run_total_dbu"))
    return statement.join(totals, "run_id").orderBy("usage_start_time")


# Rate card: USD per unit by the SKU's first word followed by "_JOBS_COMPUTE"; other SKUs pay the default.
RATE_CARD = {
    "AUTOMATED_JOBS_COMPUTE": "0.20",
    "INTERACTIVE_JOBS_COMPUTE": "0.35",
    "SERVERLESS_JOBS_COMPUTE": "0.55",
    "PREMIUM_JOBS_COMPUTE": "0.40",
}
DEFAULT_RATE = "0.30"


def rate_card_cost(
    usage: DataFrame, unit: str = "DBU", rates: dict[str, str] | None = None, default: str = DEFAULT_RATE
) -> DataFrame:
    """Per run: statement rows, total units and units priced by the rate card of the SKU's first word."""
    card = rates or RATE_CARD
    lookup = F.create_map(*[x for k, v in card.items() for x in (F.lit(k), F.lit(v).cast("decimal(10,4)"))])
    rate_key = F.concat(F.substring_index(F.col("sku_name"), "_", 1), F.lit("_JOBS_COMPUTE"))
    rate = F.coalesce(F.try_element_at(lookup, rate_key), F.lit(default).cast("decimal(10,4)"))
    lines = usage_statement(usage, unit).select("run_id", "dbu", "sku_name")
    return lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("dbu").alias("total_dbu"),
        F.sum(F.col("dbu") * rate).cast("double").alias("estimated_cost_usd"),
    )


def _distinct_job_records(usage: DataFrame) -> DataFrame:
    # Copies of a record are identical rows, so one per record_id is any one of them.
    return _job_compute(usage).dropDuplicates(["record_id"])


def _price_matches_per_record(usage: DataFrame, prices: DataFrame) -> DataFrame:
    records = _distinct_job_records(usage).select("record_id", "sku_name", "usage_start_time", "usage_quantity")
    priced = attach_prices(records, prices)
    return priced.groupBy("record_id", "sku_name", "usage_start_time", "usage_quantity").agg(
        F.count("_p_start").alias("price_rows")
    )


def unpriced_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Job compute records (each once) that no USD price covers at their start time."""
    return (
        _price_matches_per_record(usage, prices)
        .where(F.col("price_rows") == 0)
        .select("record_id", "sku_name", "usage_start_time", "usage_quantity")
    )


def double_priced_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Job compute records (each once) that match two or more USD price rows."""
    return (
        _price_matches_per_record(usage, prices)
        .where(F.col("price_rows") >= 2)
        .select("record_id", "sku_name", "usage_start_time", "price_rows")
    )


def usage_corrections_by_run(usage: DataFrame) -> DataFrame:
    """Per run: original, retracted, restated and net quantity, each record counted once.

    Two aggregations: first per (run, record), which removes copies and spreads a
    hot run over many tasks, then per run on partial sums.
    """
    per_record = (
        usage.where(F.col("usage_metadata.job_run_id").isNotNull())
        .groupBy(F.col("usage_metadata.job_run_id").alias("run_id"), "record_id")
        .agg(F.first("record_type").alias("record_type"), F.first("usage_quantity").alias("q"))
    )
    zero = F.lit(0).cast("decimal(28,6)")

    def typed(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("record_type") == kind, F.col("q"))), zero)

    return per_record.groupBy("run_id").agg(
        typed("ORIGINAL").alias("original_qty"),
        typed("RETRACTION").alias("retracted_qty"),
        typed("RESTATEMENT").alias("restated_qty"),
        F.coalesce(F.sum("q"), zero).alias("net_qty"),
    )


def duplicate_usage_records(usage: DataFrame) -> DataFrame:
    return usage.groupBy("record_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def late_usage_records(usage: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per usage day: distinct records, records ingested more than ``late_after_days`` late, worst lag."""
    per_record = usage.groupBy("usage_date", "record_id").agg(
        F.max(F.datediff("ingestion_date", "usage_date")).alias("lag_days")
    )
    return per_record.groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag_days") > late_after_days).alias("late_records"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def job_reliability(timeline: DataFrame) -> DataFrame:
    """Per job: runs, succeeded, other final state, unknown state, and success rate."""
    states = latest_run_state(timeline)
    counts = states.groupBy("workspace_id", "job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("result_state") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("result_state").isNotNull() & (F.col("result_state") != "SUCCEEDED")).alias("other_final"),
        F.count_if(F.col("result_state").isNull()).alias("unknown"),
    )
    final = F.col("succeeded") + F.col("other_final")
    return counts.withColumn(
        "success_rate", F.when(final > 0, F.col("succeeded") / final)
    )


def cost_per_successful_run(usage: DataFrame, prices: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per job with job compute usage: priced cost divided by its succeeded runs."""
    cost = priced_job_usage(usage, prices).groupBy("workspace_id", "job_id").agg(
        F.sum("usage_usd").alias("total_usd")
    )
    succeeded = job_reliability(timeline).select("workspace_id", "job_id", "succeeded")
    joined = cost.join(succeeded, ["workspace_id", "job_id"], "left").withColumn(
        "succeeded_runs", F.coalesce(F.col("succeeded"), F.lit(0)).cast("bigint")
    )
    return joined.select(
        "workspace_id",
        "job_id",
        "total_usd",
        "succeeded_runs",
        F.when(F.col("succeeded_runs") > 0, F.col("total_usd").cast("double") / F.col("succeeded_runs")).alias(
            "usd_per_success"
        ),
    )


def node_type_cost_share(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly priced cost per node type and accelerated flag, with its share of the month."""
    priced = priced_job_usage(usage, prices).withColumn(
        "month", F.trunc(utc_day(F.col("usage_start_time")), "month")
    )
    monthly = priced.groupBy("month", "node_type", "is_accelerated").agg(F.sum("usage_usd").alias("usd"))
    month_total = F.sum("usd").over(Window.partitionBy("month"))
    return monthly.withColumn(
        "share",
        F.when(month_total.isNotNull() & (month_total != 0), F.col("usd").cast("double") / month_total.cast("double")),
    )


def run_busy_seconds(timeline: DataFrame) -> DataFrame:
    """Per run: seconds covered by the union of its periods, its span, and the idle gap inside it.

    Gaps and islands: periods sorted by start within a run; a period opens a new
    island when it starts after every earlier period has ended. Windows are
    partitioned by run over distinct periods, so each task holds whole runs of
    bounded size (a run's periods are split at hour boundaries).
    """
    keys = RUN_KEYS
    micros_start = F.unix_micros("period_start_time")
    micros_end = F.unix_micros("period_end_time")
    spans = timeline.groupBy(*keys).agg(
        F.min(micros_start).alias("_s"), F.max(micros_end).alias("_e")
    )
    # Repeated periods cover nothing new; dropping them first (combined map-side) keeps a run
    # whose rows were delivered many times from filling one task of the window below.
    valid = (
        timeline.where(F.col("period_end_time") > F.col("period_start_time"))
        .select(*keys, micros_start.alias("s"), micros_end.alias("e"))
        .distinct()
    )
    ordered = Window.partitionBy(*keys).orderBy("s", "e")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    islands = (
        valid.withColumn("_reach", F.max("e").over(before))
        .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("s") > F.col("_reach")), 1).otherwise(0))
        .withColumn("_island", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_island")
        .agg((F.max("e") - F.min("s")).alias("_len"))
        .groupBy(*keys)
        .agg(F.sum("_len").alias("_busy"))
    )
    joined = spans.join(islands, keys, "left")
    busy = F.coalesce(F.col("_busy"), F.lit(0)) / F.lit(1e6)
    span = (F.col("_e") - F.col("_s")) / F.lit(1e6)
    return joined.select(
        *keys,
        busy.cast("double").alias("busy_seconds"),
        span.cast("double").alias("span_seconds"),
        (span - busy).cast("double").alias("gap_seconds"),
    )


def run_costs(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Total priced job compute cost per run (runs with a NULL run id or cost left out)."""
    return (
        priced_job_usage(usage, prices)
        .where(F.col("run_id").isNotNull())
        .groupBy(*RUN_KEYS)
        .agg(F.sum("usage_usd").alias("total_run_usd"))
        .where(F.col("total_run_usd").isNotNull())
    )


def top_cost_runs(usage: DataFrame, prices: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most expensive runs, rank 1 the most expensive, ties by run id ascending.

    ``orderBy().limit()`` plans as a per-task top-n followed by one small merge.
    """
    top = run_costs(usage, prices).orderBy(F.col("total_run_usd").desc(), F.col("run_id").asc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("total_run_usd").desc(), F.col("run_id").asc())).cast("int").alias(
            "rank"
        ),
        *RUN_KEYS,
        "total_run_usd",
    )


def _priced_records(records: DataFrame, prices: DataFrame, keys: list[str]) -> DataFrame:
    """One row per record with its quantity once, its summed price matches, and the match count."""
    priced = attach_prices(records, prices)
    return priced.groupBy("record_id", *keys).agg(
        F.first("usage_quantity").alias("usage_quantity"),
        F.sum("usage_usd").alias("usage_usd"),
        F.count("_p_start").alias("price_rows"),
    )


def daily_cost_by_sku(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Per usage day and SKU, all products: net quantity over distinct records, USD, unpriced records."""
    records = usage.dropDuplicates(["record_id"]).select(
        "record_id", "usage_date", "sku_name", "usage_start_time", "usage_quantity"
    )
    per_record = _priced_records(records, prices, ["usage_date", "sku_name"])
    return per_record.groupBy("usage_date", "sku_name").agg(
        F.sum("usage_quantity").alias("quantity"),
        F.sum("usage_usd").alias("usd"),
        F.count_if(F.col("price_rows") == 0).alias("unpriced_records"),
    )


def job_cost_by_month(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Per workspace, job and month: net units over distinct records, net USD, distinct runs."""
    records = _distinct_job_records(usage).select(
        "record_id",
        "workspace_id",
        F.col("usage_metadata.job_id").alias("job_id"),
        F.col("usage_metadata.job_run_id").alias("run_id"),
        F.trunc("usage_date", "month").alias("month"),
        "sku_name",
        "usage_start_time",
        "usage_quantity",
    )
    per_record = _priced_records(records, prices, ["workspace_id", "job_id", "run_id", "month"])
    return per_record.groupBy("workspace_id", "job_id", "month").agg(
        F.sum("usage_quantity").alias("net_quantity"),
        F.sum("usage_usd").alias("net_usd"),
        F.count_distinct("run_id").alias("runs"),
    )


def team_chargeback(usage: DataFrame, prices: DataFrame, tag: str = "team") -> DataFrame:
    """Per month and team: the cost of its own tagged usage, its share of the untagged cost, and both together.

    The untagged cost of a month is shared in proportion to the teams' own costs. Where these
    sum to 0, or no team used anything, it stays in a row of its own with a NULL team.
    Records are summed per month and team before anything is shared.
    """
    team = F.lower(F.trim(_tag("custom_tags", tag)))
    records = usage.dropDuplicates(["record_id"]).select(
        "record_id",
        F.trunc("usage_date", "month").alias("month"),
        F.when(team != "", team).alias("team"),
        "sku_name",
        "usage_start_time",
        "usage_quantity",
    )
    costs = _priced_records(records, prices, ["month", "team"]).groupBy("month", "team").agg(
        F.coalesce(F.sum("usage_usd"), F.lit(0)).cast("decimal(38,12)").alias("direct_usd")
    )
    month = Window.partitionBy("month")
    tagged = F.col("team").isNotNull()
    totals = costs.withColumn("_own", F.coalesce(F.sum(F.when(tagged, F.col("direct_usd"))).over(month), F.lit(0))).withColumn(
        "_open", F.coalesce(F.sum(F.when(~tagged, F.col("direct_usd"))).over(month), F.lit(0))
    )
    direct, own = F.col("direct_usd").cast("double"), F.col("_own").cast("double")
    shared = F.when(F.col("_own") == 0, F.lit(0.0)).otherwise(F.col("_open").cast("double") * direct / own)
    return totals.where(tagged | (F.col("_own") == 0)).select(
        "month", "team", "direct_usd", shared.alias("shared_usd"), (direct + shared).alias("total_usd")
    )


def approx_distinct_runs_by_sku_day(usage: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per usage day and SKU: approximate distinct runs (near exact for small groups) and the exact row count."""
    return usage.groupBy("usage_date", "sku_name").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("usage_metadata.job_run_id", F.lit(sketch_bits))), F.lit(0)).alias("runs"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_run_cost_quantiles(usage: DataFrame, prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per job: number of priced runs and approximate median and 95th percentile of run cost."""
    costs = run_costs(usage, prices).withColumn("_c", F.col("total_run_usd").cast("double"))
    q = F.percentile_approx("_c", [0.5, 0.95], accuracy)
    return costs.groupBy("workspace_id", "job_id").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q")).select(
        "workspace_id", "job_id", "runs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


# Stands for an open end (NULL ``price_end_time``) when comparing period ends.
_OPEN_END = dt.datetime(9999, 12, 31)


def price_list_gaps(usage: DataFrame, prices: DataFrame, currency: str = "USD") -> DataFrame:
    """``(sku_name, kind, from_time, to_time)``: where a SKU's price list leaves usage unpriced or double priced.

    Kinds: ``gap`` (a stretch between periods that no earlier period reaches),
    ``overlap`` (a period starting before the earlier ones have ended; ``to_time``
    NULL when both are open), ``no_price`` (a used SKU without any period, from
    its first to its last usage), ``before_first`` and ``after_last`` (usage before
    the first period starts or after the last one ends). Periods meeting at an
    instant neither gap nor overlap. The price list is small and fixed-size per
    SKU, so its periods are ordered with a window per SKU; usage is reduced to
    one first and last time per SKU by a partial aggregation.
    """
    far = F.lit(_OPEN_END)
    p = prices.where(F.col("currency_code") == currency).select(
        "sku_name", F.col("price_start_time").alias("s"), F.coalesce("price_end_time", far).alias("e")
    )
    earlier = Window.partitionBy("sku_name").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    w = p.withColumn("reach", F.max("e").over(earlier))
    gaps = w.where((F.col("reach") < far) & (F.col("s") > F.col("reach"))).select(
        "sku_name", F.lit("gap").alias("kind"), F.col("reach").alias("from_time"), F.col("s").alias("to_time")
    )
    overlap_end = F.least("e", "reach")
    overlaps = w.where(F.col("s") < F.col("reach")).select(
        "sku_name", F.lit("overlap").alias("kind"), F.col("s").alias("from_time"),
        F.when(overlap_end < far, overlap_end).alias("to_time"),
    )
    used = usage.groupBy("sku_name").agg(
        F.min("usage_start_time").alias("first_use"), F.max("usage_start_time").alias("last_use")
    )
    span = p.groupBy("sku_name").agg(F.min("s").alias("first_s"), F.max("e").alias("last_e"))
    no_price = used.join(span, "sku_name", "left_anti").select(
        "sku_name", F.lit("no_price").alias("kind"), F.col("first_use").alias("from_time"),
        F.col("last_use").alias("to_time"),
    )
    priced = used.join(span, "sku_name")
    before = priced.where(F.col("first_use") < F.col("first_s")).select(
        "sku_name", F.lit("before_first").alias("kind"), F.col("first_use").alias("from_time"),
        F.col("first_s").alias("to_time"),
    )
    after = priced.where((F.col("last_e") < far) & (F.col("last_use") > F.col("last_e"))).select(
        "sku_name", F.lit("after_last").alias("kind"), F.col("last_e").alias("from_time"),
        F.col("last_use").alias("to_time"),
    )
    return gaps.unionByName(overlaps).unionByName(no_price).unionByName(before).unionByName(after)
