"""Serving tables kept current by streams: windowed counts, latest availability, current stations.

Late rows must count however late they come, so no watermark drops them and
no state store grows without bound. Windowed counts are additive: each
micro-batch appends its partial counts and readers sum them (``windows.py`` merges them). The two
per-station tables are small (one row per station), so each micro-batch
writes a new version merged from the previous one; versions are keyed by
batch id, which makes a replayed batch rebuild the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockwatch.operators.availability import ELECTRIC_TYPE, MECHANIC_TYPE
from dockwatch.operators.stations import ATTRIBUTES, TIE_ORDER
from dockwatch.session import finished_folders, remove_own_folder
from dockwatch.streaming.common import start

WINDOW = "5 minutes"
WINDOW_COUNTS = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("vehicle_type_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("vehicles", T.LongType())])
VERSION_COLUMN = "version"


def window_partials(batch: DataFrame) -> DataFrame:
    """Vehicle rows per station, type and aligned five-minute window in one micro-batch."""
    return (batch.groupBy("station_id", "vehicle_type_id", F.window("ingestion_time", WINDOW).alias("w"))
            .agg(F.count(F.lit(1)).alias("vehicles"))
            .select("station_id", "vehicle_type_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "vehicles"))


def merge_windows(partials: DataFrame) -> DataFrame:
    """Partial counts of many batches as one row per station, type and window."""
    return (partials.groupBy("station_id", "vehicle_type_id", "window_start", "window_end")
            .agg(F.sum("vehicles").alias("vehicles")))


class VersionedTable:
    """A small table rewritten whole per micro-batch, one folder per batch id.

    A replayed batch rewrites its own version from the one before it. A version
    counts once its write has finished, so one cut short by a crash is passed over. Versions
    this object wrote and that two newer versions have superseded are
    removed, so the folder count stays bounded while a stream runs.
    """

    KEEP = 2

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: list[int] = []

    def _path(self, version: int) -> str:
        return f"{self.root}/{VERSION_COLUMN}={int(version):012d}"

    def _versions(self) -> list[int]:
        prefix = f"{VERSION_COLUMN}="
        return [int(name.removeprefix(prefix)) for name in finished_folders(self.spark, self.root) if name.startswith(prefix)]

    def latest(self, before: int | None = None) -> DataFrame | None:
        versions = [v for v in self._versions() if before is None or v < before]
        return self.spark.read.parquet(self._path(versions[-1])) if versions else None

    def next_version(self) -> int:
        """One past the newest stored version (0 for a new table), for writers outside a stream."""
        return max(self._versions(), default=-1) + 1

    def write(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(self._path(version))
        if int(version) not in self._written:
            self._written.append(int(version))
        self._written.sort()
        while len(self._written) > self.KEEP:
            remove_own_folder(self.spark, self._path(self._written.pop(0)))


def latest_loads(batch: DataFrame) -> DataFrame:
    """Per station and load time in a batch: mechanical, electric and other rows."""
    kind = F.col("vehicle_type_id")
    return (batch.where(F.col("station_id").isNotNull())
            .groupBy("station_id", F.col("ingestion_time").alias("last_load"))
            .agg(F.count_if(kind == MECHANIC_TYPE).alias("mechanic"),
                 F.count_if(kind == ELECTRIC_TYPE).alias("electric"),
                 F.count_if(~F.coalesce(kind.isin(MECHANIC_TYPE, ELECTRIC_TYPE), F.lit(False))).alias("others")))


def merge_latest(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Keep each station's newest load; a load split over batches adds up, older loads lose."""
    rows = latest_loads(batch)
    if previous is not None:
        rows = previous.select(*rows.columns).unionByName(rows)
    per_load = rows.groupBy("station_id", "last_load").agg(
        F.sum("mechanic").alias("mechanic"), F.sum("electric").alias("electric"), F.sum("others").alias("others"))
    newest = per_load.groupBy("station_id").agg(
        F.max_by(F.struct("last_load", "mechanic", "electric", "others"), "last_load").alias("r"))
    return newest.select("station_id", "r.last_load", "r.mechanic", "r.electric", "r.others")


def current_rows(stations: DataFrame) -> DataFrame:
    """Station rows as candidate current rows: each is its own first and last sighting."""
    return stations.where(F.col("station_id").isNotNull()).select(
        "station_id", *ATTRIBUTES, F.col("ingestion_time").alias("first_seen"),
        F.col("ingestion_time").alias("last_seen"))


def merge_current(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch of station rows into the current-stations table.

    The newest sighting wins, ties broken by the fixed tie order, so a late
    older load never overwrites newer attributes; sightings widen.
    """
    rows = current_rows(batch)
    if previous is not None:
        rows = previous.select(*rows.columns).unionByName(rows)
    per_time = rows.groupBy("station_id", "last_seen").agg(
        F.min(F.struct(*TIE_ORDER)).alias("attrs"), F.min("first_seen").alias("first_seen"))
    merged = per_time.groupBy("station_id").agg(
        F.max_by("attrs", "last_seen").alias("attrs"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))
    return merged.select("station_id", *[F.col(f"attrs.{c}").alias(c) for c in ATTRIBUTES],
                         "first_seen", "last_seen")


def start_versioned(stream: DataFrame, table: VersionedTable, merge, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        table.write(merge(table.latest(before=batch_id), batch), batch_id)
    return start(stream.writeStream.foreachBatch(run), checkpoint, trigger)
