"""Writers for stored tables (Parquet folders) and their replacement rules.

A table is replaced by writing the new one, once and in its final layout, to a
staging folder and then swapping the two by renaming. A failure while rows are
computed or written therefore never touches the table. The table that was
replaced is kept in the ``_replaced`` folder beside the staging folders until
its owner clears that folder.

The sales fact is partitioned by order month and range-clustered by
(month, customer_key, product_key), so each file holds a narrow key range
and Parquet min/max statistics skip files for key lookups. Merges write the
months they change once, in final layout, and swap them with the old ones by
renaming too. A note kept while months are being replaced lets the next job
finish what a stopped one began.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start

MONTH_COLUMN = "order_month"
# The column of a table's hash buckets ends in their number, so that a merge always uses the table's own.
BUCKET_PREFIX = "order_bucket_of_"
# Folder in a table for notes on replacements under way; readers of the table skip names that begin with an underscore.
NOTES = "_replacements"
# Hash keys are long random hex digits, which Spark's default codec stores in full and this one in half the space.
CODEC = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_table(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed table write (its success marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def new_staging_path(scratch: str, name: str) -> str:
    return f"{scratch.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex}"


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder created by this run (never a table folder)."""
    if "/_staging/" not in path:
        raise ValueError(f"refusing to delete {path}: not a staging folder")
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def with_month(df: DataFrame, date_col: str, month_col: str = MONTH_COLUMN) -> DataFrame:
    """Add the first day of the month of ``date_col`` (NULL stays NULL)."""
    return df.withColumn(month_col, month_start(date_col))


def bucket_of(key: str, buckets: int) -> "F.Column":
    """A stable hash bucket of a key in [0, buckets); a NULL key has a bucket too."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def with_partitions(df: DataFrame, date_col: str, key_col: str, buckets: int) -> DataFrame:
    """Add the order month and, with ``buckets`` > 0, a hash bucket of ``key_col``.

    Buckets split each month so that rewriting the rows of a few keys only
    replaces the (month, bucket) folders that hold them.
    """
    out = with_month(df, date_col)
    return out.withColumn(f"{BUCKET_PREFIX}{buckets}", bucket_of(key_col, buckets)) if buckets > 0 else out


def partition_columns(buckets: int) -> list[str]:
    return [MONTH_COLUMN, f"{BUCKET_PREFIX}{buckets}"] if buckets > 0 else [MONTH_COLUMN]


def bucket_count(table: DataFrame) -> int:
    """The number of hash buckets in each month of a stored table; 0 if it has none."""
    counts = [int(c.removeprefix(BUCKET_PREFIX)) for c in table.columns if c.startswith(BUCKET_PREFIX)]
    return counts[0] if counts else 0


def clustered(df: DataFrame, cols: Sequence[str], partition_cols: Sequence[str] = (), hash_keys: Sequence[str] = ()) -> DataFrame:
    """Range-partition and sort rows so files hold narrow ranges of ``cols``.

    Partition columns lead the ordering, so the writer needs no extra sort
    and each task writes few partition folders. Range bounds come from a
    sample, so a hot key value is spread over as many tasks as its range
    of the remaining sort keys allows. ``hash_keys``, columns of upper-case hex
    digits alone, are shuffled as bytes, which sort alike and take half the space.
    """
    order = [*partition_cols, *cols]
    if not order:
        return df
    packed = df.withColumns({c: F.unhex(c) for c in hash_keys}) if hash_keys else df
    ranged = packed.repartitionByRange(*order)
    return (ranged.withColumns({c: F.hex(c) for c in hash_keys}) if hash_keys else ranged).sortWithinPartitions(*order)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    hash_keys: Sequence[str] = (),
) -> None:
    """Overwrite a Parquet table."""
    _write(clustered(df, cluster_by, partition_by, hash_keys), path, partition_by)


def _write(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    # Staged and new tables alike are written whole, whatever the session's overwrite mode.
    writer = df.write.mode("overwrite").option("compression", CODEC).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def staged_replace(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    scratch: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> int:
    """Replace the table at ``path`` with ``df``; returns the rows written.

    Clustered rows are counted in the written files' footers: the range sampler
    also computes rows, which an observation would count twice.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if partition_by or cluster_by:
        staging = stage_table(df, scratch, name, partition_by, cluster_by)
        rows = spark.read.schema(df.schema).parquet(staging).count()
    else:
        obs = Observation("rows")
        staging = stage_rows(df.observe(obs, F.count(F.lit(1)).alias("rows")), scratch, name)
        rows = int(obs.get["rows"])
    swap_table(spark, staging, path, scratch)
    return rows


def stage_table(
    df: DataFrame, scratch: str, name: str, partition_by: Sequence[str], cluster_by: Sequence[str], hash_keys: Sequence[str] = (),
    arranged: bool = False,
) -> str:
    """Write rows in a table's final layout to a fresh staging folder and return its path.

    Rows that come ``arranged``, each task with few partitions and narrow key
    ranges, are only sorted, not shuffled.
    """
    staging = new_staging_path(scratch, name)
    if arranged:
        _write(df.sortWithinPartitions(*partition_by, *cluster_by), staging, partition_by)
    else:
        write_table(df, staging, partition_by, cluster_by, hash_keys=hash_keys)
    return staging


def is_fragmented(spark: SparkSession, path: str, partitions: int, files: int = 8, size: int = 32 << 20) -> bool:
    """True when a table has more than so many files in each of its partitions and they are small on average."""
    p, fs = _fs(spark, path)
    summary = fs.getContentSummary(p)
    return summary.getFileCount() > files * max(1, partitions) and summary.getLength() < size * summary.getFileCount()


def swap_table(spark: SparkSession, staging: str, path: str, scratch: str) -> None:
    """Put a staged table in the place of the one at ``path``, which is moved aside."""
    new, fs = _fs(spark, staging)
    live, _ = _fs(spark, path)
    old = None
    if fs.exists(live):
        old, _ = _fs(spark, f"{scratch.rstrip('/')}/_replaced/{staging.rsplit('/', 1)[-1]}")
        fs.mkdirs(old.getParent())
        if not fs.rename(live, old):
            raise OSError(f"cannot move {path} aside")
    fs.mkdirs(live.getParent())
    if not fs.rename(new, live):
        if old is not None:
            fs.rename(old, live)
        raise OSError(f"cannot move {staging} to {path}")
    spark.catalog.refreshByPath(path)


def stage_rows(df: DataFrame, scratch: str, name: str) -> str:
    """Write rows, flat and unclustered, to a fresh staging folder and return its path.

    Partition values stay ordinary columns here; ``stage_table`` builds
    partition folders.
    """
    staging = new_staging_path(scratch, name)
    _write(df, staging)
    return staging


def partition_folder(values: Sequence[object], partition_cols: Sequence[str]) -> str:
    """The folder of a partition inside its table."""
    return "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(partition_cols, values))


def overwrite_partitions(spark: SparkSession, staged_path: str, table_path: str, written: Sequence[str], emptied: Sequence[str]) -> None:
    """Put staged partition folders in the place of a table's, and take away those left without rows.

    Old folders are moved to ``_replaced``, as whole tables are. Doing this again
    after it stopped half-way moves only what has not been moved.
    """
    scratch, name = staged_path.rsplit("/_staging/", 1)
    aside = f"{scratch}/_replaced/{name}-{uuid.uuid4().hex}"
    for folder in [*written, *emptied]:
        if folder in written and not path_exists(spark, f"{staged_path}/{folder}"):
            continue
        if path_exists(spark, f"{table_path}/{folder}"):
            move_staged(spark, f"{table_path}/{folder}", f"{aside}/{folder}")
        if folder in written:
            move_staged(spark, f"{staged_path}/{folder}", f"{table_path}/{folder}")
    spark.catalog.refreshByPath(table_path)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that exists either whole or not at all."""
    part, fs = _fs(spark, f"{path}.part")
    out = fs.create(part, True)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if not fs.rename(part, _fs(spark, path)[0]):
        raise OSError(f"cannot write {path}")


def replace_partitions(
    spark: SparkSession,
    staged_path: str,
    table_path: str,
    touched: Sequence[tuple],
    partition_cols: Sequence[str],
    publish: tuple[str, str] | None = None,
) -> None:
    """Replace the ``touched`` partitions of a table by those that ``stage_table`` wrote; the ones it did not write become empty.

    ``touched`` holds one tuple of partition values per partition. A note in the
    table tells what is being replaced, and by what. Should the job stop between
    two partitions, the staged rows and the note stay, and
    ``finish_replacements`` completes the work. ``publish`` names a staged folder
    that describes the replacement and the place it moves to, once and only
    once, after the last partition.
    """
    table_path = table_path.rstrip("/")
    folders = [partition_folder(t, partition_cols) for t in touched]
    written = [f for f in folders if path_exists(spark, f"{staged_path}/{f}")]
    emptied = [f for f in folders if f not in written]
    note = f"{table_path}/{NOTES}/{uuid.uuid4().hex}.json"
    _write_text(spark, note, json.dumps({"staged_path": staged_path, "written": written, "emptied": emptied, "publish": publish}))
    overwrite_partitions(spark, staged_path, table_path, written, emptied)
    _publish(spark, publish)
    path, fs = _fs(spark, note)
    fs.delete(path, False)


def move_staged(spark: SparkSession, staged: str, path: str) -> None:
    """Move a folder to a new place; readers see all of it or nothing."""
    source, fs = _fs(spark, staged)
    target, _ = _fs(spark, path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"cannot move {staged} to {path}")


def _publish(spark: SparkSession, publish: Sequence[str] | None) -> None:
    if publish and path_exists(spark, publish[0]):
        move_staged(spark, *publish)


def _laid_out(spark: SparkSession, spec: dict) -> dict:
    """A note of older versions, whose rows were staged without partition folders, as one of today; its rows are staged again."""
    columns, partition_cols = spec["columns"], spec["partition_cols"]
    scratch, name = spec["staged_path"].rsplit("/_staging/", 1)
    rows = spark.read.parquet(spec["staged_path"]).select(*columns, *partition_cols)
    staged = stage_table(rows, scratch, name, partition_cols, spec["cluster_by"])
    folders = [partition_folder(t, partition_cols) for t in spec["touched"]]
    written = [f for f in folders if path_exists(spark, f"{staged}/{f}")]
    return {"staged_path": staged, "written": written, "emptied": [f for f in folders if f not in written], "publish": spec.get("publish")}


def finish_replacements(spark: SparkSession, table_path: str) -> int:
    """Complete the replacements of partitions that an earlier job began; return their number.

    Every writer of a table calls this first. The earlier job's files are
    left in place, and a mark beside its note says that it is done.
    """
    folder, fs = _fs(spark, f"{table_path.rstrip('/')}/{NOTES}")
    if not fs.exists(folder):
        return 0
    found = sorted(f.getPath().toString() for f in fs.listStatus(folder))
    open_ = [n for n in found if n.endswith(".json") and f"{n}.done" not in found]
    for note in open_:
        stream = fs.open(_fs(spark, note)[0])
        spec = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        stream.close()
        if "touched" in spec:
            spec = _laid_out(spark, spec)
        overwrite_partitions(spark, spec["staged_path"], table_path.rstrip("/"), spec["written"], spec["emptied"])
        _publish(spark, spec["publish"])
        _write_text(spark, f"{note}.done", "")
    if open_:
        spark.catalog.refreshByPath(table_path)
    return len(open_)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialize_table(spark: SparkSession, df: DataFrame, path: str, scratch: str) -> DataFrame:
    """Store a query's rows as a table (schema included) and return the stored table."""
    staged_replace(spark, df, path, scratch)
    return spark.read.parquet(path)


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification times).

    Derived tables stored under it are reused while their inputs are
    unchanged; any new, changed or removed input file gives a new digest.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1()
    for path in sorted(paths):
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        entries = []
        if fs.exists(p):
            files = fs.listFiles(p, True)
            while files.hasNext():
                status = files.next()
                entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        digest.update(path.encode())
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:16]
