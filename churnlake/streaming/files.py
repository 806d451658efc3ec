"""Ingest CSV uploads by watching the landing directory or consuming upload notifications.

Each job calls the ``after_loading`` hook after every micro-batch, including replayed ones.
Pass ``jobs.model.sync_model_with_loads`` to refresh the whole lake automatically on each upload.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from churnlake.datasets import DATASETS
from churnlake.jobs.by_uri import UriLoader
from churnlake.jobs.ingest import ingest_announced, ingest_requests, register_dataset
from churnlake.jobs.land import upload_requests
from churnlake.operators.events import (
    announced_uploads,
    unsettled_notices,
    upload_notices,
)
from churnlake.session import materialize, create_local_df
from churnlake.sources.lake import Lake
from churnlake.sources.landing import watch_uploads
from churnlake.sources.versioned import VersionedTable
from churnlake.streaming.sinks import StreamJob

Hook = Callable[[], object] | None


class IngestJob(StreamJob):
    """Base class for streaming jobs whose micro-batches identify files to load into a lake."""

    def _start_loading(
        self,
        stream_df: DataFrame,
        ingest_batch: Callable[[DataFrame], object],
        lake: Lake,
        after_loading: Hook,
        has_backlog: bool = False,
    ) -> StreamingQuery:
        """Start the query. Retry any backlog first with an empty batch, in case none arrives."""

        def process_batch(batch_df: DataFrame, batch_id: int | None = None) -> None:
            ingest_batch(batch_df)
            if after_loading:
                after_loading()

        for dataset in DATASETS.values():
            register_dataset(dataset, lake)
        if has_backlog:
            process_batch(create_local_df(self.spark, [], stream_df.schema.toDDL()))
        return self._start(stream_df, process_batch)


class LandingIngest(IngestJob):
    """Ingests recognised uploads from a versioned landing directory into the raw and typed layers.

    Each micro-batch lists new files. For each day, the directory of the latest upload among them is
    read in full, unless the lake already has a newer upload or the same files. Uploads can
    therefore arrive out of order or span multiple micro-batches.
    """

    name = "landing_ingest"

    def start(
        self,
        landing_dir: str,
        lake: Lake,
        max_files_per_trigger: int | None = None,
        after_loading: Hook = None,
    ) -> StreamingQuery:
        def ingest_batch(requests_df: DataFrame) -> None:
            ingest_requests(requests_df, lake, growing=True)

        uploads_df = watch_uploads(self.spark, landing_dir, max_files_per_trigger)
        return self._start_loading(
            upload_requests(uploads_df), ingest_batch, lake, after_loading
        )


class NotificationIngest(IngestJob):
    """Ingests each valid notification's versioned upload into the raw and typed layers on arrival.

    A late or redelivered notification never overwrites a newer load, so ingestion is idempotent
    and order-independent. A notification that may have arrived before its upload was listed is
    stored in ``pending`` and retried on every micro-batch and at startup.
    """

    name = "notified_ingest"

    @cached_property
    def pending(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("pending"))

    def start(
        self,
        events_df: DataFrame,
        get_known_uploads: Callable[[], DataFrame],
        landing_dir: str,
        lake: Lake,
        after_loading: Hook = None,
    ) -> StreamingQuery:
        """Start the query. ``get_known_uploads`` is called per batch to pick up new uploads."""

        def ingest_batch(batch_df: DataFrame) -> None:
            notifications_df = upload_notices(batch_df)
            uploads_df = get_known_uploads()
            notifications_df = notifications_df.unionByName(
                self.pending.read_like(notifications_df)
            )
            notified_uploads_df = materialize(
                announced_uploads(notifications_df, uploads_df)
            )
            ingest_announced(notified_uploads_df, landing_dir, lake)
            self.pending.commit(unsettled_notices(notified_uploads_df, uploads_df))

        return self._start_loading(
            events_df, ingest_batch, lake, after_loading, self.pending.exists()
        )


class UriIngest(IngestJob):
    """Runs a ``UriLoader`` on each batch of notifications and retries pending ones at startup."""

    name = "uri_ingest"

    def start(
        self, events_df: DataFrame, loader: UriLoader, after_loading: Hook = None
    ) -> StreamingQuery:
        has_backlog = loader.journal.exists()
        return self._start_loading(
            events_df, loader.ingest, loader.lake, after_loading, has_backlog
        )
