"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (``invoice_lines.parquet``, ``sheet_rows.parquet``,
``header_aliases.parquet``) and returns its result as a DataFrame.

Jobs that the pipeline stores (the five stages, the stage store round trips)
write to the session's stage store, :meth:`StageStore.for_session`; the rest
are read-only reports over the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lifecycle.operators import cleaning, clv, cohorts, customers, quality, rfm, sales, segments
from retail_lifecycle.operators.ranking import cut_lineage
from retail_lifecycle.plans.pipeline import StageRun, refresh_all_stages, unfinished_run_key
from retail_lifecycle.sources.stages import StageStore, materialize_stage, read_stage
from retail_lifecycle.sources import workbooks
from retail_lifecycle.sources.tables import read_invoice_lines, read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(_raw(spark, data_dir))


def _repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with repeats, for what they can't change: first purchases, active months, latest dates."""
    return cleaning.product_lines(_raw(spark, data_dir))


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.customer_metrics(_lines(spark, data_dir), _repeated(spark, data_dir))


class _Derived:
    """Lazily built customer tables over one set of clean lines, shared by a job.

    Nothing is kept for other jobs: each table is a plan over the files as they are when it
    runs, so a later job in the same session sees newly landed files. Tables
    that repeated lines can't change are made of ``repeated``, without de-duplication.
    Those that need no products are made of ``orders``, so that lines are shuffled once a job.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._source = spark, data_dir
        self.repeated = _repeated(spark, data_dir)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def lines(self) -> DataFrame:
        return self._get("lines", lambda: _lines(*self._source))

    def store_lines(self) -> None:
        """Write the clean lines once, for jobs that need them both with products and by order."""
        self._cache["lines"] = cut_lineage(self.lines.drop("description"))

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: cut_lineage(cleaning.order_sums(self.lines)))

    @property
    def rfm(self) -> DataFrame:
        return self._get("rfm", lambda: rfm.customer_rfm(rfm.rfm_scores(rfm.customer_metrics(self.orders))))

    @property
    def cohorts(self) -> DataFrame:
        return self._get("cohorts", lambda: cohorts.customer_cohort(self.repeated))

    @property
    def activity(self) -> DataFrame:
        return self._get("activity", lambda: cohorts.cohort_activity(self.repeated))

    @property
    def retention(self) -> DataFrame:
        return self._get("retention", lambda: cohorts.cohort_retention(self.activity))

    @property
    def curve(self) -> DataFrame:
        return self._get("curve", lambda: clv.overall_retention_curve(self.retention))

    @property
    def clv(self) -> DataFrame:
        return self._get("clv", lambda: clv.customer_clv(
            self.rfm, clv.customer_tenure(self.repeated, self.cohorts), clv.expected_active_months(self.curve)))

    @property
    def main_country(self) -> DataFrame:
        return self._get("main_country", lambda: customers.customer_main_country(self.orders))


def _stage_run(spark: SparkSession, data_dir: str) -> StageRun:
    return StageRun(StageStore.for_session(spark), _raw(spark, data_dir))


# -- stage 2: cleaning --------------------------------------------------------------

def dedupe_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with exact repeats collapsed (all eight source columns, NULLs equal)."""
    return cleaning.dedupe_lines(_raw(spark, data_dir))


def filter_valid_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines, repeats kept, that name a customer, have a positive price and a product code."""
    return cleaning.filter_valid_lines(_raw(spark, data_dir))


def clean_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2, stored as the clean_lines stage table."""
    return _stage_run(spark, data_dir).clean()


def quarantine_invalid_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dropped lines with the first rule broken, stored as a quarantine table."""
    store = StageStore.for_session(spark)
    dropped = cleaning.quarantine_invalid_lines(_raw(spark, data_dir))
    return store.write(dropped, "quarantined_lines",
                       "Distinct raw lines that cleaning drops, with the first rule each breaks.",
                       ("reason",))


# -- stage 3: RFM -------------------------------------------------------------------

def snapshot_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recency reference date: the day after the latest clean line."""
    return rfm.snapshot_date(_repeated(spark, data_dir))


def customer_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency in days, purchase invoices and net revenue per purchasing customer."""
    return _metrics(spark, data_dir)


def rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer metrics with their three equal-count 1-5 scores."""
    return rfm.rfm_scores(_metrics(spark, data_dir))


def customer_rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages 2-3, stored as stage tables; returns customer_rfm."""
    return _stage_run(spark, data_dir).rfm()


def rfm_as_of_job(spark: SparkSession, data_dir: str, cutoff: str = "2023-01-01") -> DataFrame:
    """Segmentation using only lines dated before ``cutoff``, as it stood then."""
    return rfm.rfm_as_of(_raw(spark, data_dir), cutoff)


# -- stage 4: cohorts ---------------------------------------------------------------

def customer_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month of each customer's first purchase."""
    return cohorts.customer_cohort(_repeated(spark, data_dir))


def monthly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct months in which each customer bought."""
    return cohorts.monthly_activity(_repeated(spark, data_dir))


def cohort_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's active months as months since its cohort month."""
    return cohorts.cohort_activity(_repeated(spark, data_dir))


def cohort_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers acquired per cohort month."""
    return cohorts.cohort_sizes(cohorts.cohort_activity(_repeated(spark, data_dir)))


def period_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per cohort and months-since-acquisition cell."""
    return cohorts.period_counts(cohorts.cohort_activity(_repeated(spark, data_dir)))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages 2 and 4, stored; returns cohort_retention (customer_cohort is stored too)."""
    return _stage_run(spark, data_dir).retention()


def headline_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean of the cohorts' retention at months 1, 3 and 6."""
    return cohorts.headline_retention(_Derived(spark, data_dir).retention)


def retention_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap rows: cohort label and retention for months 0-12."""
    return cohorts.retention_heatmap(_Derived(spark, data_dir).retention)


def repeat_within_90_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort ordering again within ninety days of its first order."""
    d = _Derived(spark, data_dir)
    return cohorts.repeat_within_days(d.lines, d.cohorts, 90)


def second_purchase_timing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: customers with a second order, median days to it, and how many within 30 days."""
    d = _Derived(spark, data_dir)
    return cohorts.second_purchase_timing(d.lines, d.cohorts)


def cohort_revenue_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per cohort and period, as a share of the cohort's first month."""
    d = _Derived(spark, data_dir)
    return customers.cohort_revenue_retention(d.lines, d.cohorts)


def cohort_cumulative_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative net revenue per acquired customer by cohort and period."""
    d = _Derived(spark, data_dir)
    revenue = customers.cohort_revenue_retention(d.lines, d.cohorts)
    return customers.cohort_cumulative_revenue(revenue, cohorts.cohort_sizes(d.activity), d.lines)


def retention_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention counted within each customer's main country."""
    d = _Derived(spark, data_dir)
    return customers.retention_by_country(d.activity, d.main_country)


# -- stage 5: lifetime value --------------------------------------------------------

def overall_retention_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-weighted retention for months 1-12 across cohorts."""
    return _Derived(spark, data_dir).curve


def expected_active_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected active months in the next year: the curve's percentages summed / 100."""
    return clv.expected_active_months(_Derived(spark, data_dir).curve)


def customer_tenure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from first to last purchase, inclusive."""
    d = _Derived(spark, data_dir)
    return clv.customer_tenure(d.repeated, d.cohorts)


def customer_clv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages 2-5, stored; returns customer_clv (the retention curve is stored too)."""
    return _stage_run(spark, data_dir).clv()


# -- stage 6: segments --------------------------------------------------------------

def segment_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages 2-6, stored; returns segment_summary in report order."""
    return _stage_run(spark, data_dir).summary()


def refresh_all_stages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every stage table in lineage order, resuming a stopped run; returns the segment summary."""
    store, raw = StageStore.for_session(spark), _raw(spark, data_dir)
    return refresh_all_stages(store, raw, unfinished_run_key(store, raw, f"refresh-{_input_key(data_dir)}"))


def segment_priority_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bubble-chart rows per segment: position, size, colour index and label."""
    d = _Derived(spark, data_dir)
    return segments.segment_priority_matrix(segments.segment_summary(d.clv, d.rfm))


def country_segment_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes and value by the customer's main country."""
    d = _Derived(spark, data_dir)
    return segments.country_segment_summary(d.rfm, d.main_country)


def segment_clv_by_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average lifetime value by cohort and segment."""
    d = _Derived(spark, data_dir)
    return segments.segment_clv_by_cohort(d.clv, d.cohorts)


def win_back_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most valuable At Risk customers."""
    d = _Derived(spark, data_dir)
    return segments.win_back_targets(d.rfm, d.clv)


def top_products_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products by net revenue within each segment."""
    d = _Derived(spark, data_dir)
    d.store_lines()
    return segments.top_products_by_segment(d.lines, d.rfm)


def segment_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue, buyers and orders per current segment."""
    d = _Derived(spark, data_dir)
    return segments.segment_monthly_revenue(d.orders, d.rfm)


def segment_holdout_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout assignment per segment, stored for later comparison of campaign results."""
    groups = segments.segment_holdout_groups(_Derived(spark, data_dir).rfm)
    return StageStore.for_session(spark).write(
        groups, "segment_holdout_groups",
        "Per scored customer: its segment and whether it is in the 10% campaign holdout.",
        ("rfm_segment", "customer_id"))


def customer_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per scored customer: segment, cohort, value, country, purchase dates."""
    d = _Derived(spark, data_dir)
    return customers.customer_profile(d.rfm, d.cohorts, d.clv, d.main_country, d.orders)


def customer_main_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country each customer mostly buys from."""
    return _Derived(spark, data_dir).main_country


# -- raw-line quality ---------------------------------------------------------------

def load_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the raw lines: rows, missing customers, cancellation lines."""
    return quality.load_profile(_raw(spark, data_dir))


def data_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every known defect in the raw lines."""
    return quality.data_quality_report(_raw(spark, data_dir))


def duplicate_line_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines occurring more than once, with copies, files and loads."""
    return quality.duplicate_line_report(_raw(spark, data_dir))


def load_file_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows, distinct rows, loads, missing customers, date range."""
    return quality.load_file_audit(_raw(spark, data_dir))


def late_line_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines loaded more than three days after their invoice date."""
    return quality.late_line_report(_raw(spark, data_dir))


def description_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes with several descriptions and the most used one."""
    return quality.description_variants(_raw(spark, data_dir))


def non_product_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postage, fees and other non-product codes: lines, net value, customers."""
    return quality.non_product_codes(_raw(spark, data_dir))


# -- trading reports ----------------------------------------------------------------

def invoice_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-level totals per (invoice, customer)."""
    return sales.invoice_totals(_lines(spark, data_dir))


def monthly_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue, orders, active and new customers, order value, cancellations."""
    d = _Derived(spark, data_dir)
    return sales.monthly_kpis(d.lines, d.cohorts)


def new_vs_returning_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly purchase revenue split between first-month and returning customers."""
    d = _Derived(spark, data_dir)
    return sales.new_vs_returning_revenue(d.lines, d.cohorts)


def price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price range, units and average price per product."""
    return sales.price_history(_lines(spark, data_dir))


def product_return_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and returned and the return rate per product."""
    return sales.product_return_rates(_lines(spark, data_dir))


def cancellation_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cancellations and their share of gross sales."""
    return sales.cancellation_summary(_lines(spark, data_dir))


def inter_purchase_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest gap between consecutive orders per repeat customer."""
    return customers.inter_purchase_gaps(_lines(spark, data_dir))


# -- stage store round trips --------------------------------------------------------

def materialize_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean lines as a stage table sorted by customer and date; read it back."""

    from retail_lifecycle.plans.pipeline import DESCRIPTIONS

    return materialize_stage(StageStore.for_session(spark), _lines(spark, data_dir), "clean_lines",
                             DESCRIPTIONS["clean_lines"], ("customer_id", "invoice_date"))


def read_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cohort retention, then read it back in heatmap order."""
    run = _stage_run(spark, data_dir)
    run.retention()
    return read_stage(run.store, "cohort_retention",
                      (F.col("cohort_month").asc(), F.col("period_number").asc_nulls_last()))


# -- workbook loading ---------------------------------------------------------------

def _sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sheet_rows"), read_table(spark, data_dir, "header_aliases")


# Version of the layout of resumable state (checkpoints, progress records,
# incremental tables); part of every resumable target's name, so state written
# under an older layout is never resumed by newer code.
STATE_LAYOUT = "v2"
STREAM_LAYOUT = "v3"


def _input_key(data_dir: str, layout: str = STATE_LAYOUT) -> str:
    """Name of the resumable state belonging to one input folder."""
    import hashlib

    digest = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{layout}_{digest}"


def normalize_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook sheet: where each of the eight columns is, and what is missing or extra."""
    return workbooks.normalize_headers(*_sheets(spark, data_dir))


def union_sheets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of every usable sheet as eight text columns."""
    return workbooks.union_sheets(*_sheets(spark, data_dir))


def reject_invalid_sheet_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook quarantine list, written to the stage store."""
    return StageStore.for_session(spark).write(
        workbooks.reject_invalid_sheet_rows(*_sheets(spark, data_dir)), "workbook_rejects",
        "Sheets lacking a required column and sheet rows with a cell that cannot be typed.",
        ("file_name", "sheet_name"))


def load_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks into the session's raw lines table; returns the loaded rows."""

    from retail_lifecycle.plans.loading import ensure_raw_table, load_workbook_batch

    store = StageStore.for_session(spark)
    table = f"{store.database}.raw_invoice_lines"
    ensure_raw_table(spark, table, f"{store.root}/raw_invoice_lines")
    return load_workbook_batch(store, *_sheets(spark, data_dir), raw_table=table)


def resume_workbook_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart-safe load of the workbooks in ``data_dir``; rows loaded per workbook.

    The raw table is named after the input folder, so rerunning the job on
    the same input resumes (or confirms) the same load.
    """
    from retail_lifecycle.plans.loading import resume_workbook_load

    store = StageStore.for_session(spark)
    name = f"raw_workbook_lines_{_input_key(data_dir)}"
    return resume_workbook_load(spark, *_sheets(spark, data_dir), table=f"{store.database}.{name}", location=f"{store.root}/{name}")


# -- segments over time, exports and incremental upkeep ------------------------------

def segment_migration_job(spark: SparkSession, data_dir: str, cutoff: str = "2023-01-01") -> DataFrame:
    """Customers moving between segments from ``cutoff`` to now."""

    from retail_lifecycle.operators.trends import segment_migration

    return segment_migration(_raw(spark, data_dir), cutoff)


def monthly_segment_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes and value re-scored at every month end."""

    from retail_lifecycle.operators.trends import monthly_segment_trend

    return monthly_segment_trend(_raw(spark, data_dir))


def segment_transition_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month probability of moving from each segment to each other."""

    from retail_lifecycle.operators.trends import segment_transition_rates

    return segment_transition_rates(_raw(spark, data_dir))


def clv_calibration_job(spark: SparkSession, data_dir: str, cutoff: str = "2023-01-01") -> DataFrame:
    """Both lifetime value forecasts made at ``cutoff`` against the revenue of the year that followed."""

    from retail_lifecycle.operators.calibration import clv_calibration

    return clv_calibration(_raw(spark, data_dir), cutoff)


def export_segment_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one customer list per segment under the store's ``exports`` folder."""

    from retail_lifecycle.plans.exports import export_segment_lists

    d = _Derived(spark, data_dir)
    target = f"{StageStore.for_session(spark).root}/exports/segment_lists/{_input_key(data_dir)}"
    return export_segment_lists(spark, d.rfm, d.clv, target)


def upsert_customer_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored cohort table up to date with every load month of ``data_dir``."""

    from retail_lifecycle.plans.incremental import upsert_customer_cohort

    return upsert_customer_cohort(StageStore.for_session(spark), _raw(spark, data_dir),
                                  key=f"cohort-upsert-{_input_key(data_dir)}")


# -- streaming ----------------------------------------------------------------------

def _stream_home(spark: SparkSession, data_dir: str, what: str) -> tuple[StageStore, str, str]:
    """Store, name and checkpoint folder of one streaming job over ``data_dir``.

    Checkpoints and the tables they feed live together under the shared
    checkpoint folder, keyed by the input folder, so a rerun resumes the same
    stream and finds its results.
    """
    from retail_lifecycle.sources.stages import shared_folder

    name = f"{what}_{_input_key(data_dir, STREAM_LAYOUT)}"
    home = f"{shared_folder(spark)}/streams/{name}"
    return StageStore(spark, f"{home}/tables", "retail_streams"), name, f"{home}/checkpoint"


def stream_clean_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines kept current from the load stream, each distinct line once."""

    from retail_lifecycle.streaming.lines import stream_clean_lines

    store, name, checkpoint = _stream_home(spark, data_dir, "stream_clean_lines")
    return stream_clean_lines(spark, data_dir, f"{store.root}/sink", checkpoint)


def stream_daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines, net revenue and orders kept current from the load stream."""

    from retail_lifecycle.streaming.lines import stream_daily_revenue

    store, name, checkpoint = _stream_home(spark, data_dir, "stream_daily_revenue")
    return stream_daily_revenue(spark, data_dir, store, name, checkpoint)


def stream_first_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first purchase, corrected when earlier lines arrive late."""

    from retail_lifecycle.streaming.lines import stream_first_purchases

    store, name, checkpoint = _stream_home(spark, data_dir, "stream_first_purchases")
    return stream_first_purchases(spark, data_dir, store, name, checkpoint)


def stream_customer_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary inputs kept current from the load stream."""

    from retail_lifecycle.streaming.lines import stream_customer_metrics

    store, name, checkpoint = _stream_home(spark, data_dir, "stream_customer_metrics")
    return stream_customer_metrics(spark, data_dir, store, name, checkpoint)


# -- sketch-based estimates ---------------------------------------------------------

def approx_rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores from sketched cut values, for very large customer bases."""

    from retail_lifecycle.operators.approx import approx_rfm_scores

    return approx_rfm_scores(_metrics(spark, data_dir))


def approx_monthly_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""

    from retail_lifecycle.operators.approx import approx_monthly_customers

    # Repeated lines don't change a sketch, so they need no shuffle to collapse.
    return approx_monthly_customers(_repeated(spark, data_dir))


def approx_order_value_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and estimated median and 90th percentile order value per segment."""

    from retail_lifecycle.operators.approx import approx_order_value_percentiles

    d = _Derived(spark, data_dir)
    return approx_order_value_percentiles(sales.invoice_totals(d.orders), d.rfm)


def stream_hourly_country_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue per country from the load stream, behind a load watermark."""

    from retail_lifecycle.streaming.arrivals import stream_hourly_country_revenue

    store, name, checkpoint = _stream_home(spark, data_dir, "stream_hourly_country_revenue")
    return stream_hourly_country_revenue(spark, data_dir, store.root.rsplit("/", 1)[0])


def stream_shopping_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopping sessions kept current from the load stream; late purchases merge them."""

    from retail_lifecycle.streaming.arrivals import stream_shopping_sessions

    store, name, checkpoint = _stream_home(spark, data_dir, "stream_shopping_sessions")
    return stream_shopping_sessions(spark, data_dir, store.root.rsplit("/", 1)[0])


def shopping_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopping sessions over all clean purchase lines, computed in one batch."""

    from retail_lifecycle.operators.sessions import sessionize

    points = cohorts.purchases(_lines(spark, data_dir)).where(F.col("invoice_date").isNotNull())
    return sessionize(points.select("customer_id", "invoice_date", "invoice", "line_revenue"))


def probabilistic_clv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """BG/NBD and Gamma-Gamma forecast of every purchasing customer's next 52 weeks."""

    from retail_lifecycle.operators.probabilistic import probabilistic_clv

    return probabilistic_clv(_lines(spark, data_dir))


def customer_segment_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's RFM segment at every month end, scored month by month."""

    from retail_lifecycle.operators.trends import customer_segment_history

    return customer_segment_history(_raw(spark, data_dir))


def retention_heatmap_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap rows with active customer counts for months 0-12."""
    return cohorts.retention_heatmap_counts(_Derived(spark, data_dir).retention)


# -- products bought together, returns, campaigns and daily monitoring -----------------

def product_bundles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners of each product by how far their orders overlap."""

    from retail_lifecycle.operators.bundles import product_bundles

    return product_bundles(_lines(spark, data_dir))


def recommend_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each customer to buy next, from partners of those it has."""

    from retail_lifecycle.operators.bundles import product_bundles, recommend_products

    lines = _lines(spark, data_dir)
    return recommend_products(lines, product_bundles(lines))


def match_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each returned product with the latest earlier purchase of it by the same customer."""

    from retail_lifecycle.operators.returns import match_returns

    return match_returns(_lines(spark, data_dir))


def segment_campaign_test_job(spark: SparkSession, data_dir: str, start: str = "2023-01-01", days: int = 90) -> DataFrame:
    """Buyers and revenue of each segment's campaign customers against its holdout.

    Customers with a number divisible by ten are the holdout.
    """

    from retail_lifecycle.operators.campaigns import segment_campaign_test

    segments_then = rfm.rfm_as_of(_raw(spark, data_dir), start)
    return segment_campaign_test(segments_then, F.col("customer_id") % 10 == 0, _lines(spark, data_dir), start, days)


def second_purchase_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still waiting for a second order by days since their first."""
    return cohorts.second_purchase_survival(_lines(spark, data_dir))


def unusual_sales_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's net revenue, what is usual for its weekday, and whether it is far from that."""

    from retail_lifecycle.operators.daily import unusual_sales_days

    return unusual_sales_days(_lines(spark, data_dir))


def customers_in_date_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each day's buyers; estimate distinct buyers of every range of months from them."""

    from retail_lifecycle.operators.daily import customers_in_date_range, daily_customers, month_ranges

    stored = StageStore.for_session(spark).write(
        daily_customers(_lines(spark, data_dir)), "daily_customers", "One sketch a day of its distinct buying customers; they can be merged.", ("sales_day",))
    return customers_in_date_range(stored, month_ranges(stored))


def churn_risk_job(spark: SparkSession, data_dir: str, start: str = "2023-01-01", days: int = 90) -> DataFrame:
    """Each customer's chance of buying nothing in the ``days`` from ``start``, and what came of it."""

    import datetime as dt

    from retail_lifecycle.operators.churn import churn_risk

    return churn_risk(_lines(spark, data_dir), rfm.rfm_as_of(_raw(spark, data_dir), start), dt.date.fromisoformat(start), days)


def refresh_from_order_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages for a shop with tables of customers, orders and order lines; returns its segment summary.

    Accounts 2n and 2n + 1 belong to one person. The stages are stored in a database of their own.
    """

    from retail_lifecycle.sources.orders import order_table_lines

    customer, orders, lineitem = (read_table(spark, data_dir, name) for name in ("customer", "orders", "lineitem"))
    lines = order_table_lines(customer, orders, lineitem, F.shiftright("c_custkey", 1))
    return StageRun(StageStore.for_session(spark, "retail_orders"), lines, clean=lambda ready: ready).summary()
