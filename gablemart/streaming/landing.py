"""The landing area: a log of all downloads, and the raw bytes of the complete ones."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.session import run_concurrently
from gablemart.sources import downloads
from gablemart.sources.decoding import (
    read_validated_chunks,
    decode_feed,
    get_rejected_files,
)
from gablemart.sources.feeds import FEEDS
from gablemart.sources.folders import SIZE_SUFFIX, copy_file
from gablemart.storage import files
from gablemart.storage.tables import AppendTable
from gablemart.storage.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)
from gablemart.streaming.runner import batch_label, run_batches

_MODES = ("keeping", "replacing")

log = logging.getLogger(__name__)


class LandingArea:
    """Ingested downloads, partitioned by feed.

    For each file name, the first complete download counts as landed, or the last one if ``replace``
    is set. This is determined from the logged names and fetch times, regardless of the batch a
    download arrives in. File content is therefore stored once for both modes and is never shuffled
    for deduplication.
    """

    def __init__(self, spark: SparkSession, out_dir: str, replace: bool = False):
        self.spark = spark
        self.out_dir = out_dir
        self.log = AppendTable(spark, f"{out_dir}/landing", downloads.DOWNLOAD_SCHEMA)
        self._mode = _MODES[replace]
        self._status = "status_replacing" if replace else "status"

    def ingest(self, data_dir: str) -> None:
        """Ingest the downloads that no earlier run has processed."""
        if not downloads.has_downloads_table(self.spark, data_dir):
            self._copy_new_files(downloads.read_downloads(self.spark, data_dir))
            return
        run_batches(
            downloads.stream_downloads(self.spark, data_dir),
            lambda batch_df, batch_id: self._note(batch_df, batch_label(batch_id)),
            self.out_dir,
            "landing",
        )

    def statuses(self) -> DataFrame:
        """Return every download with its ``status`` and ``status_replacing``."""
        log_df = self.log.read()
        first_last_ids = (
            log_df.filter("is_complete")
            .groupBy("feed", "file_name")
            .agg(
                F.expr("min(struct(fetched_at, file_id)).file_id AS first"),
                F.expr("max(struct(fetched_at, file_id)).file_id AS last"),
            )
            .selectExpr(
                "first",
                "last",
                "explode(array_distinct(array(first, last))) AS file_id",
            )
        )
        status_expr = "IF(file_id = {}, 'landed', IF(is_complete, '{}', 'incomplete')) AS {}".format
        return log_df.join(first_last_ids, "file_id", "left").selectExpr(
            "file_id",
            "feed",
            "file_name",
            "byte_count",
            status_expr("first", "skipped", "status"),
            status_expr("last", "replaced", "status_replacing"),
        )

    def files(self) -> DataFrame:
        """Return the downloads whose current status is landed."""
        return (
            self.log.read()
            .filter("is_complete")
            .join(self._passed_over(), "file_id", "anti")
        )

    def records(self) -> dict[str, DataFrame]:
        """Return the records of the landed files by feed; invalid files go to ``rejected_files/``.

        Each file is decoded once and reused by both modes, so a run parses only new files.
        """
        excluded_ids = self._passed_over()
        decoded_dir = f"{self.out_dir}/landing_decoded"
        worklists = self._list_undecoded(f"{decoded_dir}/worklists", excluded_ids)
        rejected_table = AppendTable(
            self.spark, f"{self.out_dir}/rejected_files/landing"
        )
        feed_tables = {
            feed: AppendTable(self.spark, f"{decoded_dir}/{feed}") for feed in FEEDS
        }

        def write_feed(chunks: DataFrame, label: str, feed: str) -> None:
            feed_tables[feed].append(decode_feed(chunks, feed), label)

        completed_count = min(
            len(table.labels()) for table in (rejected_table, *feed_tables.values())
        )
        for label in worklists.labels()[completed_count:]:
            load_df = self.log.read_load(label.rpartition(".")[0])
            with scratch_scope(self.spark):
                chunks = read_validated_chunks(
                    load_df.join(worklists.read_load(label), "file_id", "semi")
                )
                write_rejected = partial(
                    rejected_table.append, get_rejected_files(chunks), label
                )
                feed_writers = [
                    partial(write_feed, chunks, label, feed) for feed in FEEDS
                ]
                run_concurrently(self.spark, write_rejected, *feed_writers)
        return {
            feed: feed_tables[feed].read().join(excluded_ids, "file_id", "anti")
            for feed in FEEDS
        }

    def _list_undecoded(self, path: str, excluded_ids: DataFrame) -> AppendTable:
        """Write a worklist of file IDs per load and mode, omitting excluded or already listed IDs.

        Worklists are committed before decoding, so an interrupted run resumes with the same files.
        """
        worklists = AppendTable(self.spark, path, "file_id bigint")
        committed_labels = set(worklists.labels())
        for load_label in self.log.labels():
            if (label := f"{load_label}.{self._mode}") in committed_labels:
                continue
            file_ids = (
                self.log.read_load(load_label).filter("is_complete").select("file_id")
            )
            for other_label in committed_labels & {
                f"{load_label}.{mode}" for mode in _MODES
            }:
                file_ids = file_ids.join(
                    worklists.read_load(other_label), "file_id", "anti"
                )
            worklists.append(file_ids.join(excluded_ids, "file_id", "anti"), label)
        return worklists

    def _passed_over(self) -> DataFrame:
        """Return the IDs of skipped or replaced downloads. Both statuses are final."""
        excluded = self.statuses().filter(f"{self._status} IN ('skipped', 'replaced')")
        return materialize(excluded.select("file_id"))

    def _note(self, new_downloads: DataFrame, label: str) -> None:
        entries = new_downloads.selectExpr(
            "* EXCEPT (content)",
            "IF(is_complete, content, NULL) AS content",
            f"IF(feed IN {tuple(FEEDS)}, feed, 'other') AS folder",
        )
        self.log.append(entries, label, folder_by=["folder"])

    def _copy_new_files(self, source_files: DataFrame) -> None:
        """Copy new files to ``landing_files/<feed>/<file_id>``; the originals may be overwritten.

        A file whose size or name changes after listing was still downloading and is marked incomplete.
        """
        load_count = len(self.log.labels())
        new_files = materialize(
            source_files.join(self.log.read(), "file_id", "anti")
            if load_count
            else source_files
        )
        file_count, known_size_count = new_files.selectExpr(
            "count(*)", "count(content_length)"
        ).first()
        if unverified_count := file_count - known_size_count:
            log.warning(
                "%d files have no %s file and count as complete",
                unverified_count,
                SIZE_SUFFIX,
            )
        if load_count and not file_count:
            return
        target_dir = F.lit(
            files.to_absolute_uri(self.spark, f"{self.out_dir}/landing_files")
        )
        target_uri = F.concat_ws(
            "/", target_dir, "feed", "file_id", F.substring_index("uri", "/", -1)
        )
        target_uri = F.when(F.col("is_complete"), target_uri)
        is_complete = copy_file(F.col("uri"), target_uri).eqNullSafe(
            F.col("byte_count")
        )
        repartitioned = new_files.repartition(
            self.spark.sparkContext.defaultParallelism, "file_id"
        )
        self._note(
            repartitioned.withColumns({"is_complete": is_complete, "uri": target_uri}),
            f"files-{load_count}",
        )


def ingest_new_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new downloads and return every download's status under both deduplication modes.

    ``status`` applies when the first complete download of each file name is kept, and
    ``status_replacing`` when the last one is. Truncated downloads never land.
    """
    landing_area = LandingArea(spark, resolve_output_folder(spark, out_dir))
    landing_area.ingest(data_dir)
    return landing_area.statuses()
