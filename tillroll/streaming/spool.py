"""Spool-folder streaming: every line of each newly arrived file becomes one event.

Events are read with Spark's file stream source, which records every file it has
taken in the query's checkpoint, so a restart never reads a file twice and a file
rewritten later under the same name adds nothing. Each event carries its line text,
the name of its file and an ingest time; the time is rounded down to 10 minutes and
labels the day folder its line is written to. The text sink starts a new file at
least once per trigger interval and never writes more than 5,000 lines to one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillroll.functions.dates import day_label, floor_minutes
from tillroll.sources.files import COMPRESSED_NAME

# Files this much older than the newest one would be passed over, and their names forgotten. A
# thousand years covers every modification time, 1970 included, so each name is taken exactly once.
SEEN_FILE_MEMORY = "365000d"
ROLL_LINES = 5000
ROLL_INTERVAL = "1800 seconds"
BUCKET_MINUTES = 10


def file_name_as_delivered(name: Column) -> Column:
    """Undo the percent-encoding of a file name taken from a path URI (``%20`` -> space).

    A literal ``+`` is protected first, since URL decoding would read it as a space.
    """
    return F.url_decode(F.regexp_replace(name, r"\+", "%2B"))


#: Files with these endings are unpacked by the text source.
COMPRESSED = "*.{gz,bz2,deflate,lz4,snappy,zst}"
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def lines_as_written(content: Column) -> Column:
    """One row for each line of a file's content, a byte-order mark at its start included."""
    pieces = F.split(content.cast("string"), "\n", -1)
    return F.explode(F.when(F.element_at(pieces, -1) == "", F.slice(pieces, F.lit(1), F.size(pieces) - 1)).otherwise(pieces))


def spool_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one row per line of each new file: value, file (its name), file_modified.

    The line end (\\n or \\r\\n) is in no value; header and blank lines are events too.
    ``max_files_per_trigger`` bounds each micro-batch (back-pressure).

    Spark's text source drops a byte-order mark, so a file is taken as a whole and cut into lines in
    its task, which must hold it (spool files are rolled at a size; Spark allows up to 2 GB). Compressed files
    do come from the text source, without their mark.
    """

    def source(kind: str) -> DataStreamReader:
        reader = spark.readStream.format(kind).option("maxFileAge", SEEN_FILE_MEMORY)
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader

    name, landed = F.col("_metadata.file_name"), F.col("_metadata.file_modification_time").alias("file_modified")
    whole = source("binaryFile").schema(BINARY_FILE).load(folder).where(~name.rlike(COMPRESSED_NAME))
    plain = whole.select(name.alias("file"), landed, lines_as_written(F.col("content")).alias("value"))
    packed = source("text").option("lineSep", "\n").option("pathGlobFilter", COMPRESSED).load(folder)
    return plain.unionByName(packed.select(name.alias("file"), landed, "value")).select(
        F.regexp_replace("value", "\r$", "").alias("value"), file_name_as_delivered(F.col("file")).alias("file"), "file_modified"
    )


def with_ingest_time(events: DataFrame, clock: Column | None = None) -> DataFrame:
    """Stamp each event with ``ingest_ts`` from ``clock``; by default the processing time.

    The default is one value per micro-batch. Passing ``F.col('file_modified')`` uses the
    time each file landed in the folder instead.
    """
    stamp = F.current_timestamp() if clock is None else clock
    return events.withColumn("ingest_ts", stamp.cast("timestamp"))


def with_time_bucket(events: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Add ``bucket`` (ingest_ts rounded down to ``minutes``) and ``day`` (its yy-MM-dd UTC label)."""
    bucket = floor_minutes(F.col("ingest_ts"), minutes)
    return events.withColumn("bucket", bucket).withColumn("day", day_label(F.col("bucket")))


def start_rolling_text_sink(
    events: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
    roll_lines: int = ROLL_LINES,
) -> StreamingQuery:
    """Write event values as plain .txt files in one folder per day label.

    A file holds at most ``roll_lines`` lines, and every trigger (by default each 1,800
    seconds) starts new files. The file sink commits each batch once in its log, so a
    restart from ``checkpoint`` neither loses nor repeats lines.
    """
    trigger = trigger or {"processingTime": ROLL_INTERVAL}
    return (
        events.select("value", "day")
        .writeStream.format("text")
        .partitionBy("day")
        .option("maxRecordsPerFile", str(roll_lines))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start(folder)
    )


def read_rolled_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read written text files back: one row per line with its Day folder label and Value."""
    files = spark.read.format("binaryFile").load(folder)
    day = F.regexp_extract("path", r"/day=([^/]+)/[^/]*$", 1)
    return files.select(day.alias("Day"), lines_as_written(F.col("content")).alias("Value"))


def spool_events(
    spark: SparkSession, folder: str, clock: Column | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Spool lines with file name, ingest time, 10-minute bucket and day label."""
    return with_time_bucket(with_ingest_time(spool_lines(spark, folder, max_files_per_trigger), clock))


def start_spool_to_text(
    spark: SparkSession,
    spool_folder: str,
    out_folder: str,
    checkpoint: str,
    clock: Column | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The whole spool flow: new files' lines, stamped and bucketed, rolled into day folders."""
    events = spool_events(spark, spool_folder, clock, max_files_per_trigger)
    return start_rolling_text_sink(events, out_folder, checkpoint, trigger)
