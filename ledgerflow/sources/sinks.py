"""Sinks: versioned tables, clustered layouts, JSON export and all-or-nothing publishing.

A versioned table is a folder with one data folder for each write and numbered snapshot files,
each listing the data folders that make up the table from then on. A write, append or overwrite,
first finishes its data folder and then publishes the next snapshot by renaming a finished file,
so readers see all of its rows at once or none. A write that fails leaves a folder that no
snapshot names. Readers take the newest snapshot; finding it lists one folder and runs no job.

Jobs with several outputs (invoices, lines, stock, rejects) write each output under a run
folder and then write a manifest file. Outputs without a manifest were never published; a
rerun of the same batch finds the manifest and reuses the published outputs instead of issuing
anything twice.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOTS = "snapshots"
DATA = "data"
MANIFEST = "manifest.json"


def filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _read_json(spark: SparkSession, path: str) -> dict | None:
    """The contents of a JSON file, or None if there is no such file; any other error is raised."""
    fs, file = filesystem(spark, path)
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _write_json(spark: SparkSession, path: str, record: dict) -> None:
    fs, file = filesystem(spark, path)
    stream = fs.create(file, False)
    stream.write(bytearray(json.dumps(record).encode()))
    stream.close()


def _rename_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file unless the target exists; says whether it did."""
    fs, path = filesystem(spark, source)
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(path, filesystem(spark, target)[1], no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def _snapshot_file(path: str, version: int) -> str:
    return os.path.join(path, SNAPSHOTS, f"{version}.json")


def current_version(spark: SparkSession, path: str) -> int | None:
    """Number of the table's newest snapshot; None if nothing was ever written."""
    fs, folder = filesystem(spark, os.path.join(path, SNAPSHOTS))
    if not fs.exists(folder):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return max((int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit()), default=None)


def read_versioned(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A table written by :func:`write_table`, as it is now or as an earlier version had it."""
    if version is None:
        version = current_version(spark, path)
    found = None if version is None else _read_json(spark, _snapshot_file(path, version))
    if found is None:
        raise FileNotFoundError(f"no such version under {path}")
    return spark.read.parquet(*[os.path.join(path, DATA, folder) for folder in found["data"]])


def write_table(df: DataFrame, path: str, mode: str = "append") -> int:
    """Add rows to a table, or replace all of its rows; returns the new version.

    Readers see the table as it was until every row is written. If another writer publishes
    first, an append is put on top of that version. Earlier versions stay readable.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    spark, folder = df.sparkSession, uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(os.path.join(path, DATA, folder))
    while True:
        version = current_version(spark, path)
        kept = [] if version is None or mode == "overwrite" else _read_json(spark, _snapshot_file(path, version))["data"]
        version = 0 if version is None else version + 1
        aside = os.path.join(path, SNAPSHOTS, f"{uuid.uuid4().hex}.unpublished")
        _write_json(spark, aside, {"data": [*kept, folder]})
        if _rename_new(spark, aside, _snapshot_file(path, version)):
            return version


def write_clustered_invoices(invoices: DataFrame, path: str, partitions: int | None = None) -> None:
    """Invoices partitioned by invoice month, files range-clustered by customer within a month.

    A range partition on (year, month, customer_id) gives every task a contiguous slice, so a
    month's files cover disjoint customer ranges and Parquet min/max statistics let a
    customer filter skip files; a month filter prunes folders. A busy month is spread over
    several tasks instead of one. Rows are sorted by month first, the order a partitioned write
    needs, so that it keeps them sorted by customer. Without ``partitions`` the count follows
    ``spark.sql.shuffle.partitions`` (sized to the data) and AQE merges small ranges.
    """
    order = ["invoice_year", "invoice_month", "customer_id", "invoice_id"]
    dated = invoices.withColumn("invoice_year", F.year("invoice_date")).withColumn(
        "invoice_month", F.month("invoice_date")
    )
    ranged = dated.repartitionByRange(partitions, *order) if partitions else dated.repartitionByRange(*order)
    (
        ranged
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .partitionBy("invoice_year", "invoice_month")
        .parquet(path)
    )


def write_clustered_lines(lines: DataFrame, path: str, partitions: int | None = None) -> None:
    """Invoice lines range-clustered by product_id (then invoice_id, so a hot product splits)."""
    order = ["product_id", "invoice_id"]
    ranged = lines.repartitionByRange(partitions, *order) if partitions else lines.repartitionByRange(*order)
    (
        ranged
        .sortWithinPartitions("product_id", "invoice_id")
        .write.mode("errorifexists")
        .parquet(path)
    )


def read_clustered_invoices(spark: SparkSession, path: str) -> DataFrame:
    from ledgerflow.schemas import columns

    return spark.read.parquet(path).select(*columns("invoices"))


def document_json(docs: DataFrame, key: str = "invoice_id") -> DataFrame:
    """Each document as one JSON object with null fields written out."""
    body = F.to_json(F.struct(*[F.col(c) for c in docs.columns]), {"ignoreNullFields": "false"})
    return docs.select(key, body.alias("doc"))


def export_documents(docs: DataFrame, path: str, key: str = "invoice_id") -> DataFrame:
    """Write one JSON document per line to ``path``; returns the (key, doc) records."""
    records = document_json(docs, key)
    records.select("doc").write.mode("errorifexists").text(path)
    return records


def manifest_path(folder: str) -> str:
    return os.path.join(folder, MANIFEST)


def manifest(spark: SparkSession, folder: str) -> dict | None:
    """What a run folder published (``batch``, ``attempt``, ``outputs``); None before that.

    Only a missing file means "not published": any other read error is raised.
    """
    return _read_json(spark, manifest_path(folder))


def input_id(spark: SparkSession, root: str) -> str:
    """An id of a data folder's contents: its tables' names, sizes and modification times."""
    fs, path = filesystem(spark, root)
    tables = []
    for status in fs.listStatus(path):
        summary = fs.getContentSummary(status.getPath())
        tables.append((status.getPath().getName(), summary.getLength(), summary.getFileCount(), status.getModificationTime()))
    return hashlib.sha256(json.dumps(sorted(tables)).encode()).hexdigest()[:16]


def is_published(spark: SparkSession, folder: str, batch_id: str) -> bool:
    """Whether the folder holds this batch's outputs; a folder used by another batch raises."""
    found = manifest(spark, folder)
    if found and found["batch"] != batch_id:
        raise ValueError(f"{folder} holds the outputs of batch {found['batch']}, not of {batch_id}; use a new folder")
    return found is not None


def publish(outputs: dict[str, DataFrame], folder: str, batch_id: str, notes: dict | None = None) -> None:
    """Write every output under ``folder`` and then the manifest that makes them visible.

    Each output goes to ``folder/<name>/attempt=<id>``; the manifest names the attempt, so a
    half-written earlier attempt is simply never referenced. The manifest itself is written
    aside and renamed, so a stop at any moment leaves either none or a whole one. ``notes`` are
    small facts about the batch that the manifest keeps beside its own.
    """
    spark = next(iter(outputs.values())).sparkSession
    if is_published(spark, folder, batch_id):
        return
    attempt = uuid.uuid4().hex[:12]
    for name, df in outputs.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, name, f"attempt={attempt}"))
    record = {**(notes or {}), "batch": batch_id, "attempt": attempt, "outputs": sorted(outputs)}
    aside = f"{manifest_path(folder)}.{attempt}"
    _write_json(spark, aside, record)
    if not _rename_new(spark, aside, manifest_path(folder)):
        raise RuntimeError(f"another run published {folder} first")


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An output of a published run (raises if the run never published)."""
    found = manifest(spark, folder)
    if found is None:
        raise FileNotFoundError(f"nothing was published in {folder}")
    return spark.read.parquet(os.path.join(folder, name, f"attempt={found['attempt']}"))
