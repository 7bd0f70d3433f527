"""Incremental export: each visit that arrives is exported once.

The visit table is read as a stream with its declared schema; the other
tables are read as they stand when a micro-batch runs.  Each micro-batch
builds the export documents of its kept visits (a small cohort, so detail
tables are restricted to it before aggregation) and writes them to
``<out>/batch_id=<n>`` as a whole, so a replayed batch replaces its own
output and the sink is idempotent.  The file source records processed files
in the checkpoint: a restart on the same checkpoint reads only new files, so
no visit is missed or exported twice.  Records charted after a visit's
export are not added later -- the stream follows visits, not records.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ehrspark.codes import DEFAULT_CODES, Codes
from ehrspark.operators.cohort import kept_visits
from ehrspark.plans.extract import JSON_OPTIONS, WRITE_OPTIONS, extract_documents
from ehrspark.schemas import EXPORT_DOCUMENT_SCHEMA, SOURCE_SCHEMAS
from ehrspark.sources.catalog import Catalog
from ehrspark.sources.outputs import replace_own_folder


def visit_stream(spark: SparkSession, folder: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The visit table as a stream of new files in ``folder``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["visit"]).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def table_source(catalog: Catalog, name: str = "visit") -> tuple[str, str | None]:
    """The folder to stream a table from, and the file name to look for there:
    a table stored as a folder is that folder, a single file lies in its parent."""
    path = catalog.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(catalog.path(name))
    fs = path.getFileSystem(catalog.spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return path.toString(), None
    return path.getParent().toString(), path.getName()


def export_batch(catalog: Catalog, batch: DataFrame, batch_id: int, out_path: str,
                 codes: Codes = DEFAULT_CODES) -> None:
    """Export the kept visits of one micro-batch to its own folder; the other
    tables are read as they stand when the batch runs."""
    batch = batch.persist()  # every section looks its visits up here
    docs = extract_documents(catalog.fresh(), kept_visits(batch, codes), codes, selective=True)
    path = f"{out_path.rstrip('/')}/batch_id={int(batch_id)}"
    try:
        replace_own_folder(docs.sparkSession, path,
                           lambda target: docs.write.options(**WRITE_OPTIONS).json(target))
    finally:
        batch.unpersist()


def extract_incremental(catalog: Catalog, folder: str, out_path: str, checkpoint: str,
                        glob: str | None = None, max_files_per_trigger: int | None = None,
                        codes: Codes = DEFAULT_CODES, available_now: bool = True
                        ) -> StreamingQuery:
    """Start the incremental export; with ``available_now`` it drains the
    files present and stops (run it on a schedule), else it keeps running."""
    stream = visit_stream(catalog.spark, folder, glob, max_files_per_trigger, catalog.fmt)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: export_batch(catalog, df, bid, out_path, codes))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_incremental_output(spark: SparkSession, out_path: str) -> DataFrame:
    """All exported documents (every batch folder); empty before the first batch."""
    try:
        df = spark.read.schema(EXPORT_DOCUMENT_SCHEMA).options(**JSON_OPTIONS).json(
            f"{out_path.rstrip('/')}/batch_id=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], EXPORT_DOCUMENT_SCHEMA)
    return df.select(*[F.col(f.name) for f in EXPORT_DOCUMENT_SCHEMA.fields])
