"""Load the visitor dimension as snapshot extracts arrive in a folder.

Visitor extract files land in a folder of their own (or match a file name pattern in a shared folder),
each holding the rows of one or more snapshots with a ``snapshot`` column. A file stream picks them up; every
micro-batch is handed to the same load that the batch jobs use, one snapshot at a time in snapshot order. Visitors
who already have a version of the snapshot are left out, so a snapshot may arrive in several files and a micro-batch
replayed after a failure adds nothing. New visitors of a snapshot older than the last one loaded stop the stream with
an error: they can't be put between stored versions. The stream's progress lives in its checkpoint folder, so a restarted query continues with the files it has
not yet seen.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.tourism import LOAD_TIMES, Sources, StarRun
from starloom.session import scratch_folder
from starloom.sources.schemas import DIM_VISITOR, SOURCE_SCHEMAS
from starloom.sources.storage import Warehouse
from starloom.streaming.arrivals import add_arrivals


def arriving_rows(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of a table's rows from the Parquet files that arrive in ``folder``, with its declared schema.

    ``pattern`` keeps only files whose name matches it, for a folder shared by several tables.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_visitor_loads(spark: SparkSession, arrivals: str, source_root: str, warehouse: Warehouse,
                         checkpoint_location: str, load_times: dict[int, datetime] | None = None,
                         deduplicate: bool = False, available_now: bool = True,
                         pattern: str | None = None) -> StreamingQuery:
    """Start a query that loads each arriving visitor snapshot into ``warehouse``.

    ``arrivals`` is the folder the extracts land in; ``source_root`` holds the other tables of each
    snapshot (addresses and, for ``deduplicate``, bookings). With ``available_now`` the query loads what
    is there and stops; otherwise it keeps watching the folder. With ``deduplicate``, duplicates are also found between
    files, and every file loads its snapshot again (see ``arrivals``).
    """
    run = StarRun(spark, Sources(spark, source_root), warehouse,
                  load_times=dict(load_times or LOAD_TIMES))

    def load(batch: DataFrame, batch_id: int) -> None:
        # the distinct snapshot numbers of one micro-batch: a handful of values
        snapshots = [r.snapshot for r in batch.select("snapshot").distinct().orderBy("snapshot").collect()]
        for snapshot in snapshots:
            rows = batch.where(F.col("snapshot") == F.lit(snapshot)).drop("snapshot")
            if deduplicate:
                add_arrivals(run, snapshot, rows)
                continue
            rows = run.not_loaded("dim_visitor", snapshot, rows, "visitor_id")
            if rows.isEmpty():
                continue
            run.load_visitors(snapshot, rows=rows)

    writer = (arriving_rows(spark, arrivals, "visitor", pattern).writeStream.foreachBatch(load)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _streamed(spark: SparkSession, root: str, deduplicate: bool) -> DataFrame:
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    # the pattern finds the table both as one file and as a folder of part files
    query = stream_visitor_loads(spark, f"{root}/visitor.parquet*", root, warehouse, scratch_folder(spark, "stream"),
                                 deduplicate=deduplicate)
    query.awaitTermination()
    return warehouse.read("dim_visitor").select(*DIM_VISITOR.fieldNames())


def load_visitors_streaming(spark: SparkSession, root: str) -> DataFrame:
    """The visitor dimension built by streaming the visitor extracts of ``root`` through the loads."""
    return _streamed(spark, root, deduplicate=False)


def deduplicate_arriving_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated visitor dimension, built from the visitors as they arrive; surrogate keys are left out."""
    return _streamed(spark, root, deduplicate=True).drop("visitor_sk")
