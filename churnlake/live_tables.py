"""Readers for the lake tables maintained by incremental merges and streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from churnlake.jobs.by_uri import outcome_report
from churnlake.jobs.incremental import (
    ALL_CUSTOMERS,
    REACTIVATIONS,
    RUNNING_TOTALS,
    merged_table,
)
from churnlake.operators.running import exclude_future_activity
from churnlake.sources.lake import Lake
from churnlake.streaming.alerts import AbandonmentAlerts, ReactivationAlerts
from churnlake.streaming.transactions import (
    CustomerStatus,
    DailyChannelTotals,
    SegmentVolume,
)
from churnlake.streaming.uploads import UploadMonitor, UploadReadiness

# These tables also accept an ``as_of`` date later than the last date their stream has processed.
DATED_TABLES: dict[str, Callable[..., DataFrame]] = {
    "customer-status": lambda lake, as_of=None: CustomerStatus.in_lake(lake).statuses(
        as_of
    ),
    "segment-volume": lambda lake, as_of=None: SegmentVolume.in_lake(lake).volumes(
        as_of
    ),
}

LIVE_TABLES: dict[str, Callable[[Lake], DataFrame]] = DATED_TABLES | {
    "customer-totals": lambda lake: exclude_future_activity(
        merged_table(lake, RUNNING_TOTALS).read()
    ),
    "reactivations": lambda lake: merged_table(lake, REACTIVATIONS).read(),
    "all-customers": lambda lake: merged_table(lake, ALL_CUSTOMERS).read(),
    "return-alerts": lambda lake: ReactivationAlerts.in_lake(lake).alerts.read(),
    "churn-alerts": lambda lake: AbandonmentAlerts.in_lake(lake).alerts.read(),
    "channel-totals": lambda lake: DailyChannelTotals.in_lake(lake).totals.read(),
    "hourly-uploads": lambda lake: UploadMonitor.in_lake(lake).hourly.read(),
    "dead-letters": lambda lake: UploadMonitor.in_lake(lake).dead_letters.read(),
    "upload-readiness": lambda lake: UploadReadiness.in_lake(lake).readiness.read(),
    "upload-journal": outcome_report,
}
