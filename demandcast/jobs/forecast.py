"""Forecast job: builds a report and a backlog from a request list and the warehouse.

:func:`run_forecast` does a full run, :func:`resume_forecast` appends to the output of earlier runs, and
:func:`refresh_forecast` handles late-arriving sales. All three maintain the same two output files.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, ForecastConfig
from demandcast.functions.times import is_before, to_timestamp_ntz_literal
from demandcast.jobs.forecaster import Forecaster
from demandcast.jobs.history import SalesHistory
from demandcast.operators.key_filter import KeyFilter
from demandcast.operators.reporting import union_reports, assemble_report
from demandcast.operators.requests import (
    limit_requests,
    filter_requested,
    distinct_requested_keys,
    find_entries_without_forecast,
)
from demandcast.operators.weekly import Route, weekly_row_hash
from demandcast.sources import report_files
from demandcast.sources.manifest import (
    items_loaded_between,
    build_sales_manifest,
    detect_sales_changes,
    have_same_files,
)
from demandcast.sources.publication import Snapshot, Publication, row_hash
from demandcast.sources.warehouse import Warehouse
from demandcast.sources.workspace import checkpoint

Requests = DataFrame | str | None

# Lineage metadata stored with each report row.
FORECAST_METADATA_TYPES = {
    # The run that produced the row, counted from the last full run.
    "run_no": "int",
    # Whether that run was a refresh of an earlier report.
    "refreshed": "boolean",
    # The load-time cutoff that the run applied to sales; null if there was none.
    "loaded_before": "timestamp_ntz",
    # A hash of the weekly totals that the run used.
    "sales_digest": "bigint",
    "n_obs": "int",
    "y_min": "double",
    "y_max": "double",
}
_MODEL_METADATA_COLUMNS = ("sales_digest", "n_obs", "y_min", "y_max")


@dataclass(frozen=True)
class ForecastRun:
    """The published output of a run. Every requested key is in exactly one of ``rows`` and ``backlog``.

    ``rows`` has the report columns, followed by the metadata columns. After a resumed run it is read from the
    published files, so it is only valid until another run replaces them.
    """

    rows: DataFrame
    backlog: DataFrame

    @property
    def report(self) -> DataFrame:
        """The report rows without the metadata columns."""
        return self.rows.drop(*FORECAST_METADATA_TYPES)


def models_path(output_dir: str, config: ForecastConfig = DEFAULT_CONFIG) -> str:
    """Return the path of the configured level's fitted models under ``output_dir``."""
    return f"{output_dir}/models_by_{config.level.name}"


def run_forecast(
    warehouse: Warehouse,
    output_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    requests: Requests = None,
    keep_models: bool = False,
    item_weeks: DataFrame | None = None,
) -> ForecastRun:
    """Forecast a request list and overwrite the level's report and backlog in ``output_dir``.

    Args:
        warehouse: The source tables. Load times and vendors are optional.
        output_dir: A directory accessible to every executor.
        config: Hierarchy level, fiscal windows, entry limit and model settings.
        requests: A ``line_no, key`` DataFrame, or the path of a CSV file with a header. By default SKUs come from
            the warehouse's request list, and at other levels every code is treated as requested.
        keep_models: Whether to also save the fitted models, at :func:`models_path`.
        item_weeks: Output of :meth:`SalesHistory.reduce_sales` for the training and holdout weeks, to share across runs.

    Entries that are blank, unknown, unusable, over the limit or have insufficient history go to the backlog.
    """
    job = _ForecastJob(warehouse, output_dir, config, requests)
    forecaster = Forecaster(SalesHistory(warehouse, config, job.due, item_weeks))
    models = _fit(forecaster)
    if keep_models:
        models = checkpoint(models.drop("points"), warehouse.sales_tasks)
        forecaster.store(models, models_path(output_dir, config))
    rows = job.report_rows(
        _build_forecasts(forecaster, models, run_no=1), forecaster.history
    )
    # Caller-supplied aggregates may be stale relative to the sales files, so record no manifest for them.
    return job.publish_whole(
        rows, run_no=1, manifest=job.manifest if item_weeks is None else None
    )


def resume_forecast(
    warehouse: Warehouse,
    output_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    requests: Requests = None,
) -> ForecastRun:
    """Forecast the entries missing from the report in ``output_dir`` and append them. Existing rows are unchanged.

    Only the new rows are written. A missing or partially written report is treated as empty. A report that was built
    with different settings, or contains a key that is no longer requested, is rejected. ``config.max_entries`` counts
    from the top of the full list, so a long list can be processed in stages by raising the limit.

    As long as the sales files and items are unchanged, keys that an earlier run could not forecast are not
    re-aggregated. If there are also no newly requested keys, neither this run nor the next refresh reads the sales.
    """
    job = _ForecastJob(warehouse, output_dir, config, requests)
    publication = job.publication
    snapshot = job.publication.current()
    if not snapshot:
        return run_forecast(warehouse, output_dir, config, job.entries)
    existing_keys = checkpoint(publication.report(snapshot).select("key"))
    run_no = snapshot.notes["run_no"] + 1
    validate_report_keys(existing_keys, job.due)
    new_items = job.newly_due_items(snapshot)
    pending = (
        find_entries_without_forecast(job.due, existing_keys)
        if new_items is None
        else new_items
    )
    new_rows, updates = None, {}
    if new_items is None or not new_items.isEmpty():
        forecaster = Forecaster(_load_sales_history(warehouse, config, pending))
        rows = job.report_rows(
            _build_forecasts(forecaster, _fit(forecaster), run_no), forecaster.history
        )
        if not rows.isEmpty():
            new_rows, updates = rows, {"run_no": run_no}
        if new_items is not None:
            updates |= {
                "appended": {"items": new_items},
                "checked_run": updates.get("run_no", run_no - 1),
            }
    if updates or not publication.answers(snapshot, job.entries):
        snapshot, backlog = publication.publish(
            new_rows, job.entries, snapshot, **updates
        )
    else:
        backlog = find_entries_without_forecast(job.entries, existing_keys)
    return ForecastRun(publication.rows(snapshot), backlog)


def refresh_forecast(
    warehouse: Warehouse,
    output_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    requests: Requests = None,
    loaded_before: datetime | None = None,
) -> ForecastRun:
    """Incrementally update ``output_dir`` to match a full run on the sales loaded before ``loaded_before`` (default: all).

    The report tracks the sales files and items it was built from. Only newly requested keys and keys whose items or
    sales rows have changed are re-aggregated; if there are none, the sales are not read. Of these keys, those whose
    totals differ are refitted and marked ``refreshed``. Keys that no longer qualify, or that a changed list or limit
    excludes, are removed from the report. Only part files containing a changed row are rewritten. Any other change
    of settings is rejected.
    """
    filtered_warehouse = warehouse
    if loaded_before is not None:
        warehouse.verify("unit_sales")
        filtered_warehouse = warehouse.filter_sales(
            lambda sales: sales.filter(is_before(F.col("loaded_at"), loaded_before))
        )
    job = _ForecastJob(warehouse, output_dir, config, requests, loaded_before)
    publication = job.publication
    snapshot = job.publication.current()
    if not snapshot:
        forecaster = Forecaster(SalesHistory(filtered_warehouse, config, job.due))
        initial_forecasts = _build_forecasts(
            forecaster, _fit(forecaster), 1, loaded_before
        )
        return job.publish_whole(
            job.report_rows(initial_forecasts, job.history), 1, job.manifest
        )

    run_no = snapshot.notes["run_no"] + 1
    existing_rows = checkpoint(publication.rows(snapshot))
    affected_keys, manifest, sources_changed = job.changes_since(
        snapshot, existing_rows
    )
    forecasts = existing_rows.drop("label", "vendor_number", "vendor_name")
    if has_affected_keys := not affected_keys.isEmpty():
        forecaster = Forecaster(
            _load_sales_history(
                filtered_warehouse, config, filter_requested(affected_keys, job.due)
            )
        )
        refreshed = _refresh_stale_forecasts(
            forecaster,
            forecasts.join(affected_keys, "key", "left_semi"),
            run_no,
            loaded_before,
        )
        forecasts = union_reports(
            forecasts.join(affected_keys, "key", "left_anti"), refreshed
        )
    rows = job.report_rows(forecasts, job.history)
    if _compute_content_hash(rows) != _compute_content_hash(existing_rows):
        _, backlog = publication.revise(
            snapshot, rows, job.entries, run_no=run_no, **job.sources(run_no, manifest)
        )
        return ForecastRun(rows, backlog)
    if (
        sources_changed
        or has_affected_keys
        or not publication.answers(snapshot, job.entries)
    ):
        publication.publish(
            None, job.entries, snapshot, **job.sources(run_no - 1, manifest)
        )
    return ForecastRun(rows, find_entries_without_forecast(job.entries, rows))


def validate_report_keys(report: DataFrame, requested: DataFrame) -> None:
    """Raise ``ValueError`` if the report contains a key that the request list, or its limit, now excludes."""
    if (
        unrequested_row := report.select("key")
        .join(distinct_requested_keys(requested), "key", "left_anti")
        .first()
    ):
        raise ValueError(
            f"the report holds {unrequested_row.key}, which is no longer due; refresh it or start a fresh run"
        )


class _ForecastJob:
    """Shared state for full, resumed and refresh runs. The constructor validates inputs before anything is written."""

    def __init__(
        self,
        warehouse: Warehouse,
        output_dir: str,
        config: ForecastConfig,
        requests: Requests,
        loaded_before: datetime | None = None,
    ) -> None:
        level = config.level
        warehouse.items(level)
        self._weeks = warehouse.calendar.weeks(config.train).through(
            warehouse.calendar.weeks(config.holdout)
        )
        warehouse.sales(self._weeks)
        self.manifest = (
            None if warehouse.is_filtered else build_sales_manifest(warehouse)
        )
        self._loaded_before = loaded_before
        self._vendors = (
            warehouse.vendors(level)
            if level.is_sku and warehouse.has("sku_vendors")
            else None
        )
        self.entries = load_request_entries(warehouse, config, requests)
        self.due = limit_requests(self.entries, config.max_entries)
        self.history = SalesHistory(warehouse, config, self.due)
        layout = report_files.ReportLayout(
            level, config.report_weeks, vendors=self._vendors is not None
        )
        holiday_lookup = (
            Forecaster(self.history).holidays if config.chain_holidays else None
        )
        settings = repr(
            (replace(config, max_entries=None), layout, self._weeks, holiday_lookup)
        )
        self.publication = Publication(
            warehouse.spark, output_dir, layout, settings, FORECAST_METADATA_TYPES
        )

    def report_rows(self, forecasts: DataFrame, history: SalesHistory) -> DataFrame:
        """Join the current labels and vendors to the forecasts and checkpoint the resulting report rows."""
        rows = assemble_report(forecasts, history.labels(), self._vendors)
        return checkpoint(
            rows.select(*self.publication.layout.columns, *FORECAST_METADATA_TYPES),
            history.warehouse.sales_tasks,
        )

    def publish_whole(
        self, rows: DataFrame, run_no: int, manifest: DataFrame | None
    ) -> ForecastRun:
        """Overwrite the report with the checkpointed ``rows``. ``manifest`` lists their source sales files, if known."""
        _, backlog = self.publication.publish(
            rows, self.entries, run_no=run_no, **self.sources(run_no, manifest)
        )
        return ForecastRun(rows, backlog)

    def sources(self, run_no: int, manifest: DataFrame | None) -> dict[str, object]:
        """Return the source metadata that :meth:`changes_since` needs, for a report that is current through ``run_no``."""
        tables = (
            {}
            if manifest is None
            else {"sales": manifest, "items": self.history.items.drop("name")}
        )
        return {
            "tables": tables,
            "checked_run": run_no,
            "cutoff": self._loaded_before and str(self._loaded_before),
        }

    def newly_due_items(self, snapshot: Snapshot) -> DataFrame | None:
        """Return ``item_key, key`` for requested keys not yet processed, or None if earlier runs' inputs may have changed."""
        metadata = snapshot.notes
        items = self.history.items.drop("name")
        if (
            self.manifest is None
            or not snapshot.tables
            or metadata["cutoff"]
            or metadata["checked_run"] < metadata["run_no"]
        ):
            return None
        if not have_same_files(
            self.manifest, self.publication.table(snapshot, "sales")
        ):
            return None
        previous_items = self.publication.table(snapshot, "items")
        changed_items = checkpoint(_diff_item_mappings(items, previous_items))
        return (
            changed_items
            if filter_requested(changed_items, previous_items).isEmpty()
            else None
        )

    def changes_since(
        self, snapshot: Snapshot, existing_rows: DataFrame
    ) -> tuple[DataFrame, DataFrame | None, bool]:
        """Return the keys whose rows may be stale or missing, the current manifest, and whether the sources changed."""
        warehouse = self.history.warehouse
        items = self.history.items.drop("name")
        all_keys = items.select("key").union(existing_rows.select("key"))
        if self.manifest is None or not snapshot.tables:
            return checkpoint(all_keys.distinct()), self.manifest, True
        changes = detect_sales_changes(
            warehouse, self.publication.table(snapshot, "sales"), self._weeks
        )
        if changes.items is None:
            return checkpoint(all_keys.distinct()), changes.manifest, True

        cutoff = snapshot.notes["cutoff"] and datetime.fromisoformat(
            snapshot.notes["cutoff"]
        )
        changed_items = changes.items.union(
            items_loaded_between(warehouse, self._weeks, cutoff, self._loaded_before)
        )
        affected_dfs = [
            KeyFilter(checkpoint(changed_items.distinct())).narrow(items),
            _diff_item_mappings(items, self.publication.table(snapshot, "items")),
            # Runs resumed after the sales or items changed used inputs that no manifest records, so recheck their rows.
            existing_rows.filter(F.col("run_no") > snapshot.notes["checked_run"]),
        ]
        keys = union_reports(*(df.select("key") for df in affected_dfs)).distinct()
        return (
            checkpoint(keys),
            changes.manifest,
            changes.files_differ or cutoff != self._loaded_before,
        )


def _diff_item_mappings(items: DataFrame, previous_items: DataFrame) -> DataFrame:
    """Return the symmetric difference of the ``item_key, key`` pairs in two item tables."""
    return (
        items.unionByName(previous_items)
        .groupBy("item_key", "key")
        .count()
        .filter(F.col("count") == 1)
        .drop("count")
    )


def _load_sales_history(
    warehouse: Warehouse, config: ForecastConfig, entries: DataFrame
) -> SalesHistory:
    """Build the history for a possibly small subset of the catalogue, filtering out other items' sales at the scan."""
    entries = checkpoint(entries)
    history = SalesHistory(warehouse, config, entries)
    if history.route is Route.BROADCAST:
        return history
    item_filter = KeyFilter(checkpoint(history.items.select("item_key")))
    return SalesHistory(warehouse.filter_sales(item_filter.narrow), config, entries)


def _refresh_stale_forecasts(
    forecaster: Forecaster,
    existing: DataFrame,
    run_no: int,
    loaded_before: datetime | None,
) -> DataFrame:
    """Return forecasts for the history's keys, reusing ``existing`` rows and refitting only where weekly totals changed."""
    stored_digests = existing.select("key", "sales_digest", F.lit(True).alias("known"))
    weekly = _get_weekly_digests(forecaster).withColumn(
        "sales_digest", F.bit_xor("digest").over(Window.partitionBy("key"))
    )
    weekly = checkpoint(
        weekly.join(stored_digests, ["key", "sales_digest"], "left"),
        forecaster.history.warehouse.sales_tasks,
    )
    models = _fit(forecaster, weekly.filter(F.col("known").isNull()))
    recomputed = _build_forecasts(forecaster, models, run_no, loaded_before).withColumn(
        "refreshed", F.lit(True)
    )
    return union_reports(
        existing.join(
            weekly.filter("known").select("key").distinct(), "key", "left_semi"
        ),
        recomputed,
    )


def load_request_entries(
    warehouse: Warehouse, config: ForecastConfig, requests: Requests
) -> DataFrame:
    """Load the request list as ``line_no, key``."""
    level = config.level
    if isinstance(requests, DataFrame):
        return requests.withColumnRenamed(level.code_column, "key").select(
            "line_no", "key"
        )
    if requests is not None:
        return report_files.read_requests(warehouse.spark, str(requests), level)
    if level.is_sku:
        return warehouse.requests(level)
    return (
        warehouse.items(level).select(F.col("key").alias("line_no"), "key").distinct()
    )


def _get_weekly_digests(forecaster: Forecaster) -> DataFrame:
    return forecaster.scored_weeks().select(
        "key", "ds", "y", weekly_row_hash().alias("digest")
    )


def _fit(forecaster: Forecaster, weekly: DataFrame | None = None) -> DataFrame:
    weekly = _get_weekly_digests(forecaster) if weekly is None else weekly
    return forecaster.fit_with_actuals(
        weekly, F.bit_xor("digest").alias("sales_digest")
    )


def _build_forecasts(
    forecaster: Forecaster,
    models: DataFrame,
    run_no: int,
    loaded_before: datetime | None = None,
) -> DataFrame:
    run_metadata = {
        "run_no": F.lit(run_no),
        "refreshed": F.lit(False),
        "loaded_before": to_timestamp_ntz_literal(loaded_before),
    }
    return forecaster.wide_forecast(
        models, carried=_MODEL_METADATA_COLUMNS
    ).withColumns(run_metadata)


def _compute_content_hash(df: DataFrame) -> int | None:
    return df.agg(F.bit_xor(row_hash(df.columns))).first()[0]
