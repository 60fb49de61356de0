"""Table sinks: per-partition replacement, JSON record export and publishing.

Tables are written by single distributed ``DataFrame.write`` calls; publishing copies the
exported files in tasks.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import new_run_dir

COPY_BYTES = 8 << 20


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (e.g. one source's table);
    other partitions of the table at ``path`` are left untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Commit ``df`` as a Parquet table and return it read back, with the types of ``df``.
    A table that an earlier run of the same job committed there is returned as it is.

    Reading the committed files back cuts the lineage, so later steps of a job reuse
    the result instead of recomputing it, and a restarted job can start from it.
    """
    store_table(df, path, partition_by)
    return read_committed(df, path)


def store_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Commit ``df`` as :func:`write_table` does, without listing its files to read them back."""
    if not committed(df.sparkSession, path):
        writer = df.write.mode("append")  # a stopped write leaves no committed file
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)


def read_committed(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` with the columns and types of ``df``, also where it is empty or
    a partition value looks like a number."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` came to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def export_json(records: DataFrame, root: str, by: Sequence[str] = ("workbook", "export_name")) -> None:
    """Write JSON Lines folders, one per value of ``by`` (for example one folder per
    workbook and export name).

    ``records`` has the ``by`` columns, ``position`` and ``record`` (a JSON object
    text with null fields kept).  Each line is ``{"position": n, "record": {...}}``,
    so no task has to sort a whole file to keep the row order.  An export that is
    complete stays as it is.

    The rows are dealt out by the first column of ``by``, so that the number of files grows
    with the folders and not with folders times tasks; a large folder is split over tasks.
    """
    line = F.concat(
        F.lit('{"position":'), F.col("position").cast("string"), F.lit(',"record":'), F.col("record"), F.lit("}")
    )
    if not committed(records.sparkSession, root):
        lines = records.select(*by, line.alias("value")).hint("rebalance", by[0])
        lines.write.mode("append").partitionBy(*by).text(root)


def read_export(spark: SparkSession, root: str, by: Sequence[str] = ("workbook", "export_name")) -> DataFrame:
    """The lines of an export as ``value``, with the columns of its folders as text."""
    return spark.read.schema(", ".join(f"{c} string" for c in ("value", *by))).text(root)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def open_folder(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, as tasks use it, and the path in it."""
    scheme, _, rest = path.partition(":/")
    if not rest:
        return FileSystem.from_uri(path)
    # Spark doesn't encode its paths, and the folder of a value with a slash has %2F in its name
    return FileSystem.from_uri(quote(f"file:///{rest.lstrip('/')}" if scheme == "file" else path, safe=":/@"))


def copy_file(source: str, target: str) -> None:
    """Copy a file under a temporary name, compare what was stored, then give it its name."""
    (files, path), (out, final) = open_folder(source), open_folder(target)
    out.create_dir(final.rpartition("/")[0])
    temporary = f"{final}.{uuid.uuid4().hex[:8]}.tmp"

    def digest(system: FileSystem, name: str, copy=None) -> str:
        found = hashlib.sha256()
        with system.open_input_stream(name, compression=None) as stream:
            while part := stream.read(COPY_BYTES):
                found.update(part)
                if copy:
                    copy.write(part)
        return found.hexdigest()

    with out.open_output_stream(temporary, compression=None) as copy:
        sent = digest(files, path, copy)
    if digest(out, temporary) != sent:
        raise OSError(f"{target} was stored with other content")
    out.move(temporary, final)


def _copy_with_retries(paths: list[tuple[str, str]], attempts: int) -> tuple[str, int, str | None]:
    """Copy the parts of one export, each pair from source to target, up to ``attempts`` times."""
    error = None
    for attempt in range(1, attempts + 1):
        try:
            for source, target in paths:
                copy_file(source, target)
            return "ok", attempt, None
        except Exception as exc:  # any failure of the copy is retried
            error = f"{type(exc).__name__}: {exc}"
    return "failed", attempts, error


def publish(
    spark: SparkSession,
    exports_root: str,
    by: Sequence[str],
    primary: str,
    mirror: str | None,
    attempts: int = 3,
) -> DataFrame:
    """Copy every exported file to the primary target and, where that succeeded, from there to
    the mirror.

    Each file is copied by itself, with ``attempts`` tries for each target and a comparison of
    checksums, so one that fails changes nothing for the others.  A target that exists already
    is left untouched.  Returns one row per exported file (the ``by`` columns) and target
    ('primary', 'mirror'): status ('ok', 'failed' or 'skipped'), attempts and error.
    """
    targets = {name: path for name, path in (("primary", primary), ("mirror", mirror)) if path is not None}
    taken = {name for name, path in targets.items() if path_exists(spark, path)}
    schema = ", ".join([*(f"{c} string" for c in by), "target string", "status string", "attempts int", "error string"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for *keys, paths in batch.itertuples(index=False):
                # the folders that name the export keep their names in the targets
                inside = [path[path.index(f"/{by[0]}=") :] for path in paths]
                status, source = "ok", None
                for name, root in targets.items():
                    if status != "ok":
                        status, tries, error = "skipped", 0, None
                    elif name in taken:
                        status, tries, error = "failed", 0, f"target {root} already exists; it is left untouched"
                    else:
                        sources = paths if source is None else [source + part for part in inside]
                        status, tries, error = _copy_with_retries([(s, root + part) for s, part in zip(sources, inside)], attempts)
                    source = root
                    rows.append((*keys, name, status, tries, error))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    fields = ["path string", "modificationTime timestamp", "length long", "content binary", *(f"{c} string" for c in by)]
    files = spark.read.format("binaryFile").schema(", ".join(fields)).load(exports_root)  # the content isn't read
    # a fixed number of tasks: paths are short, but the files behind them take time to copy
    dealt = files.select(*by, "path").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *by)
    exports = dealt.groupBy(*by).agg(F.collect_list("path").alias("paths"))
    # stored, so that reading the outcome twice doesn't copy twice
    return write_table(exports.mapInPandas(run, schema), f"{new_run_dir(spark, 'publish')}/outcome")
