"""Receiver-export jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it
needs from ``tables_dir`` and returns a DataFrame.  ``ReceiverChain`` builds
the shared steps once per call: parse dates, collapse deploy dates, keep
temperature rows, summarize and buffer deployments, cut readings.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import receivers as rcv
from tidewater.operators import reports
from tidewater.operators.manifest import earliest_arrival
from tidewater.operators.sequence import number_within
from tidewater.operators.store import Store, loaded_keys as stored_keys, skip_loaded_uids
from tidewater.session import materialize, run_dir
from tidewater.sources.receiver_files import receiver_file_rows
from tidewater.sources.tables import read_table


class ReceiverChain:
    """Lazily built, shared intermediate frames of the receiver load."""

    def __init__(self, spark: SparkSession, tables_dir: str, rx: DataFrame | None = None,
                 votes: DataFrame | None = None):
        """Export rows come from ``tables_dir`` unless passed in, and so do the votes on
        their date orders, which may rest on more rows than those passed in."""
        self.spark = spark
        self.tables_dir = tables_dir
        self._rx = rx
        self._votes = votes

    @cached_property
    def rx(self) -> DataFrame:
        """Export rows: the ``rx_export`` table, unless rows were passed in."""
        if self._rx is not None:
            return self._rx
        return read_table(self.spark, self.tables_dir, "rx_export")

    @cached_property
    def store_meta(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "store_meta")

    @cached_property
    def votes(self) -> DataFrame:
        """Voted date orders, three rows per export file, written once.

        Written so that the join back to every export row is planned from the
        table's real size: a broadcast when small, a shuffle join otherwise.
        """
        votes = self._votes if self._votes is not None else rcv.vote_datetime_format(self.rx)
        return materialize(self.spark, votes, "date-votes")

    @cached_property
    def parsed(self) -> DataFrame:
        return rcv.parse_receiver_dates(self.rx, self.votes)

    @cached_property
    def deploy_stats(self) -> DataFrame:
        """Deploy-date counts per export file and station, written for the same reason."""
        return materialize(self.spark, rcv.deploy_date_stats(self.parsed), "deploy-date-stats")

    @cached_property
    def collapsed(self) -> DataFrame:
        return rcv.collapse_deploy_dates(self.parsed, self.deploy_stats)

    @cached_property
    def temps(self) -> DataFrame:
        # Read by the deployment summary, the window count and the cut:
        # written once to the shared checkpoint folder, cutting the lineage.
        return materialize(self.spark, rcv.temperature_readings(self.collapsed))

    @cached_property
    def deployments(self) -> DataFrame:
        return materialize(self.spark, rcv.receiver_deployments(self.temps))

    @cached_property
    def windows(self) -> DataFrame:
        return materialize(self.spark, rcv.buffer_windows(self.deployments, self.temps,
                                                          self.store_meta))

    @cached_property
    def readings(self) -> DataFrame:
        """Buffered readings with their source ``export_path`` and ``line_no``."""
        return rcv.receiver_readings(self.temps, self.windows)

    @cached_property
    def labels(self) -> DataFrame:
        return rcv.label_deployments(self.rx)

    @cached_property
    def deployment_rows(self) -> DataFrame:
        return rcv.receiver_deployment_rows(self.windows, self.deployments, self.labels)

    @cached_property
    def new_deployment_rows(self) -> DataFrame:
        """Deployment rows whose uid is not in the main store yet."""
        return skip_loaded_uids(self.deployment_rows.where(F.col("m_uid").isNotNull()),
                                self.store_meta, "m_uid", "m_uid")


def vote_datetime_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voted date field order per export file and date column."""
    return ReceiverChain(spark, tables_dir).votes


def parse_receiver_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three date columns of every export row as UTC instants."""
    return ReceiverChain(spark, tables_dir).parsed.select(
        "export_path", "line_no", "reading_time", "deploy_time", "recover_time")


def collapse_deploy_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective deploy time of every export row."""
    return ReceiverChain(spark, tables_dir).collapsed.select(
        "export_path", "line_no", "station_name", "n_deploy_dates", "collapsed",
        "effective_deploy_time")


def order_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each station in time order, numbered from 1, ties in file order."""
    parsed = ReceiverChain(spark, tables_dir).parsed.where(F.col("reading_time").isNotNull())
    # Numbering reads the rows several times: written, their dates are parsed once.
    rows = materialize(spark, parsed.select("export_path", "station_name", "line_no", "reading_time"),
                       "reading-times")
    seq = number_within(rows, ["export_path", "station_name"], ["reading_time", "line_no"],
                        "reading_time")
    return seq.select("export_path", "station_name", "seq", "line_no", "reading_time")


def receiver_temperature_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated temperature-channel rows of every deployment."""
    return ReceiverChain(spark, tables_dir).temps.select(
        "export_path", "line_no", "station_name", "receiver", "effective_deploy_time",
        "reading_time", "recover_time", "description", "temp")


def label_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location and project label per station, project and catalog number."""
    return ReceiverChain(spark, tables_dir).labels


def split_compound_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorder type and serial of each receiver name."""
    return rcv.split_compound_fields(ReceiverChain(spark, tables_dir).rx)


def receiver_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-deployment attributes, span, rate and reading count."""
    return ReceiverChain(spark, tables_dir).deployments


def buffer_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buffered, numbered receiver deployments."""
    return ReceiverChain(spark, tables_dir).windows.select(
        "m_uid", "export_path", "station_name", "effective_deploy_time", "window_start",
        "window_end", "n_in_window")


def receiver_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings-table rows of the kept receiver deployments."""
    return rcv.readings_table_columns(ReceiverChain(spark, tables_dir).readings)


def _store(spark: SparkSession, chain: ReceiverChain, label: str) -> Store:
    return Store(spark, run_dir(spark, label), main_base=chain.store_meta)


def load_receivers(chain: ReceiverChain, store: Store) -> DataFrame:
    """Trial load: empty staging, then stage new deployments and their readings."""
    store.reset_staging()
    new = chain.new_deployment_rows
    readings = chain.readings.join(new.select(F.col("m_uid").alias("t_uid")), "t_uid", "left_semi")
    store.append(rcv.readings_table_columns(readings), new, staged=True)
    return store.deployments(staged=True)


def ingest_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage receiver deployments not yet stored; returns the staged deployments."""
    chain = ReceiverChain(spark, tables_dir)
    return load_receivers(chain, _store(spark, chain, "ingest-receivers"))


def load_receiver_files(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Lines of the receiver exports dropped as CSV files; their deployments are staged.

    Of a path that arrived several times, the first arrival is staged, as in every load.
    The staged tables are written to ``folder``, by default a new one.
    """
    files = read_table(spark, tables_dir, "archive_files")
    rows = materialize(spark, receiver_file_rows(files), "receiver-lines")
    first = earliest_arrival(files).select("file_id")
    chain = ReceiverChain(spark, tables_dir, rx=rows.join(first, "file_id", "left_semi").drop("file_id"))
    load_receivers(chain, Store(spark, folder or run_dir(spark, "receiver-files"), main_base=chain.store_meta))
    return rows


def promote_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the receiver load, promote it, and return main deployments after."""
    chain = ReceiverChain(spark, tables_dir)
    store = _store(spark, chain, "promote-staging")
    load_receivers(chain, store)
    store.promote()
    return store.deployments(staged=False)


def loaded_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths, project IDs and deployment UIDs already in the main store."""
    return stored_keys(read_table(spark, tables_dir, "store_meta"))


def merged_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receiver readings with their deployment attributes."""
    chain = ReceiverChain(spark, tables_dir)
    return reports.merged_view(rcv.readings_table_columns(chain.readings),
                               chain.new_deployment_rows)


def weekly_position_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean bottom temperature per position and week, buffered deployments only."""
    return reports.weekly_position_mean(ReceiverChain(spark, tables_dir).readings)


def temperature_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly position means in 99 equal classes."""
    return reports.temperature_classes(weekly_position_mean(spark, tables_dir))


def weekly_map_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered, classed points per week inside the mapped region, written per week."""
    layers = reports.weekly_map_layers(temperature_classes(spark, tables_dir))
    reports.write_map_layers(layers, run_dir(spark, "weekly-map-layers"))
    return layers


def append_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the receiver load to the main store, twice; returns main deployments.

    The second append adds nothing: rows whose deployment key is already in
    a target table are skipped, table by table.
    """
    chain = ReceiverChain(spark, tables_dir)
    store = _store(spark, chain, "append-tables")
    readings = rcv.readings_table_columns(chain.readings)
    for _ in range(2):
        store.append(readings, chain.new_deployment_rows, staged=False)
    return store.deployments(staged=False)


def reset_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the receiver load, then empty staging; returns the (empty) staged readings."""
    chain = ReceiverChain(spark, tables_dir)
    store = _store(spark, chain, "reset-staging")
    load_receivers(chain, store)
    store.reset_staging()
    return store.readings(staged=True)
