"""The warehouse layers under a single root path, and the five-stage pipeline that runs over them.

Stages communicate only through persisted data, so a run can start at any stage whose input exists.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics.fact import FACT_TABLE
from tallymill.analytics.layer import AnalyticsLayer
from tallymill.analytics.summaries import CUSTOMER_SUMMARY_TABLE, PRODUCT_SUMMARY_TABLE
from tallymill.clock import batch_id_at
from tallymill.functions.dates import DEFAULT_DATE_FORMATS, DateFormat
from tallymill.ingest.manifests import (
    parse_manifests,
    read_manifest_files,
    rebuild_plan,
)
from tallymill.ingest.raw_layer import RawLayer
from tallymill.operators.frames import aggregate, create_local_df
from tallymill.quality.report import Report
from tallymill.quality.suite import run_suite
from tallymill.sources.deliveries import Deliveries
from tallymill.sources.store import MissingInput, Store
from tallymill.staging.database import DatabaseStaging
from tallymill.staging.table import STAGING, StagingTable
from tallymill.trusted.layer import RawFiles, RawLines, TrustedLayer

log = logging.getLogger(__name__)

STAGES = ("ingest", "trusted", "load", "analytics", "quality")


class NothingAccepted(ValueError):
    """Raised when none of the delivered files is usable."""


def stages_between(first: str, last: str) -> tuple[str, ...]:
    """Return the stages from ``first`` to ``last``, inclusive."""
    stages = (
        STAGES[STAGES.index(first) : STAGES.index(last) + 1]
        if {first, last} <= set(STAGES)
        else ()
    )
    if not stages:
        raise ValueError(
            f"Cannot run from '{first}' to '{last}'; the order is {', '.join(STAGES)}"
        )
    return stages


class Warehouse:
    """The data layers under ``root``. Analytics tables are registered in the catalog under ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root
        self.raw = RawLayer(spark, f"{root}/raw")
        self.trusted = TrustedLayer(spark, f"{root}/trusted")
        self.staging = StagingTable(Store(spark, f"{root}/staging"))
        self.analytics = AnalyticsLayer(
            Store(spark, f"{root}/analytics", rebuildable=True), database
        )
        self.report_path = f"{root}/quality/report.json"

    def rebuild_plan(self) -> DataFrame:
        """Return the trusted stage's planned action for each landed file: 'build', 'rebuild' or 'skip'."""
        return rebuild_plan(parse_manifests(read_manifest_files(self.spark, self.root)))


@dataclass
class Run:
    """Configuration for one pipeline run and, after ``execute``, the outcome of each stage.

    ``deliveries`` is the input to the ingest stage, which fails if no file is usable unless ``allow_empty``
    is set. ``raw_input`` and ``trusted_input`` override the inputs of the trusted and load stages.
    ``append`` and ``limit`` apply to the load stage, which also writes to the ``mirror`` database table
    if configured. Append mode loads only files that are not yet in staging, plus those whose
    ``source_path`` is in ``reload``.

    Unchanged files are not ingested or cleaned again, and a rerun with the same ``run_time`` also skips
    the load and analytics stages if they already completed. ``force`` reruns every stage, but does
    not append a file twice.
    """

    warehouse: Warehouse
    run_time: datetime
    deliveries: Deliveries | None = None
    raw_input: RawLines | RawFiles | None = None
    trusted_input: DataFrame | None = None
    allow_empty: bool = False
    force: bool = False
    append: bool = False
    limit: int | None = None
    mirror: DatabaseStaging | None = None
    reload: Sequence[str] = ()
    date_forms: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
    loaded_files: int = field(default=0, init=False)
    loaded_lines: int = field(default=0, init=False)
    outcomes: dict[str, str] = field(default_factory=dict, init=False)
    report: Report | None = field(default=None, init=False)

    def execute(self, first: str = STAGES[0], last: str = STAGES[-1]) -> Run:
        """Run the stages in order, stopping at the first exception. Failed quality checks do not raise."""
        for stage in stages_between(first, last):
            self.outcomes[stage] = getattr(self, stage)()
            log.info("%s: %s", stage, self.outcomes[stage])
        return self

    def ingest(self) -> str:
        if self.deliveries is None:
            raise MissingInput("The ingest stage needs delivered files")
        file_status_df = self.warehouse.raw.ingest(
            self.deliveries, self.run_time, self.force
        )
        status_counts = sorted(
            aggregate(
                file_status_df, ["status"], "count(*)", "min(source_path)"
            ).collect()
        )
        outcome = (
            ", ".join(
                f"{count} {status} (such as {path})"
                for status, count, path in status_counts
            )
            or "no files"
        )
        if not self.allow_empty and all(
            row.status != "accepted" for row in status_counts
        ):
            raise NothingAccepted(f"No usable CSV file was delivered: {outcome}")
        return outcome

    def trusted(self) -> str:
        layer = self.warehouse.trusted
        raw_input = self.raw_input or self.warehouse.raw.as_input()
        if not layer.build(raw_input, self.run_time, self.force, self.date_forms):
            return "skipped, the input is unchanged"
        return "{row_count_valid} lines kept, {row_count_rejected} rejected".format(
            **layer.manifest()
        )

    def load(self) -> str:
        trusted = self.warehouse.trusted
        staging = self.warehouse.staging
        run_key = self._key(trusted.store) if self.trusted_input is None else None
        if not self.force and staging.store.current().was_made_by(run_key):
            return "skipped, this run has loaded these lines already"
        load_args = self.run_time, self.append, self.limit
        if self.trusted_input is None:
            self.loaded_files, result = staging.load_files(
                trusted, *load_args, self.reload, run_key, self._copy_to_mirror
            )
        else:
            self._copy_to_mirror(self.trusted_input)
            result = staging.load(self.trusted_input, *load_args)
        if result is None:
            return "skipped, staging holds every file already"
        self.loaded_lines = result.batch_rows
        return f"{result.batch_rows} lines in batch {result.batch_id}, {result.table_rows} in staging"

    def analytics(self) -> str:
        staging = self.warehouse.staging
        layer = self.warehouse.analytics
        run_key = self._key(staging.store)
        if not self.force and layer.store.current().was_made_by(run_key):
            layer.publish_names()
            return "skipped, this run has built the tables already"
        statistics = layer.refresh(staging.lines(), self.run_time, run_key).facts[
            "statistics"
        ]
        return ", ".join(
            f"{column_stats[0]['row_count']} rows in {table}"
            for table, column_stats in statistics.items()
        )

    def quality(self) -> str:
        staging = self.warehouse.staging.store.current()
        analytics = self.warehouse.analytics.store.current()
        if not staging.tables and not analytics.tables:
            raise MissingInput(
                "There is nothing to check; run the load and analytics stages first"
            )
        self.report = run_suite(
            self.warehouse.spark,
            lambda name: (staging if name == STAGING else analytics).read(name),
            self.run_time,
        )
        self.report.save(self.warehouse.spark, self.warehouse.report_path)
        return ", ".join(
            [self.report.status, *(f"{name} failed" for name in self.report.failed())]
        )

    def summary(self) -> DataFrame:
        """Return a one-row summary of load counts and current table totals. The quality stage must have run."""
        warehouse = self.warehouse
        table_stats = {
            row.table_name: row for row in warehouse.analytics.sizes().collect()
        }
        counts = {
            "loaded_files": self.loaded_files,
            "skipped_files": warehouse.trusted.by_file()[0].count() - self.loaded_files,
            "appended_lines": self.loaded_lines,
            "staging_rows": warehouse.staging.lines().count(),
            "fact_rows": table_stats[FACT_TABLE].row_count,
            "product_rows": table_stats[PRODUCT_SUMMARY_TABLE].row_count,
            "customer_rows": table_stats[CUSTOMER_SUMMARY_TABLE].row_count,
        }
        schema = ", ".join(
            [
                *(f"{name} bigint" for name in counts),
                "net_revenue decimal(18,2), run_status string",
            ]
        )
        row = (
            *counts.values(),
            str(table_stats[FACT_TABLE].net_revenue),
            self.report.status,
        )
        return create_local_df(warehouse.spark, [row], schema)

    def _copy_to_mirror(self, lines_df: DataFrame) -> None:
        if self.mirror:
            self.mirror.load(lines_df, self.run_time, self.append, self.limit)

    def _key(self, source: Store) -> str:
        """Build an idempotency key from the batch id, the current version of ``source`` and the load options."""
        manifest_path = source.manifest_path(source.current().version)
        options = (
            f"append={self.append}, limit={self.limit}, reload={sorted(self.reload)}"
        )
        return f"{batch_id_at(self.run_time)} from {manifest_path}, {options}"
