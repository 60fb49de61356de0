"""Raw files as tables: stored page bodies and ``.xlsx`` workbooks.

Both use Spark's ``binaryFile`` source, so listing and reading are distributed and
each file is one row; a small per-file helper turns the bytes into rows.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import SCHEMAS, check_schema, read_table

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CELLS_SCHEMA = "workbook string, sheet string, row int, col int, value string, kind string"


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Captures in the snapshots schema.

    ``parquet``: ``path`` is the folder holding ``snapshots.parquet`` (validated).
    ``binaryFile``: ``path`` holds raw bodies laid out as
    ``<source>/<page_type>/<name>.html``; the file's modification time is both the
    capture and the arrival time, status is 200 and page_id a hash of the path.
    """
    if fmt == "parquet":
        return read_table(spark, path, "snapshots")
    if fmt != "binaryFile":
        raise ValueError(f"unknown page format {fmt!r}")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.html").option("recursiveFileLookup", "true").load(path)
    layout = r"([^/]+)/([^/]+)/[^/]+$"
    stamp = F.col("modificationTime").cast("timestamp_ntz")
    pages = files.select(
        F.xxhash64("path").alias("page_id"),
        F.regexp_extract("path", layout, 1).alias("source"),
        F.regexp_extract("path", layout, 2).alias("page_type"),
        F.col("path").alias("url"),
        stamp.alias("snapshot_ts"),
        stamp.alias("ingested_ts"),
        F.lit(200).alias("status"),
        F.decode("content", "UTF-8").alias("html"),
    )
    check_schema(pages.schema, SCHEMAS["snapshots"], path)
    return pages


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _text_of(element) -> str:
    """The text of a shared or inline string: its plain text or its rich-text runs
    (phonetic runs are not part of the value)."""
    parts = []
    for child in element:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            run = child.find(f"{_MAIN}t")
            parts.append(run.text or "" if run is not None else "")
    return "".join(parts)


def workbook_cells(content: bytes, workbook: str) -> list[tuple]:
    """(workbook, sheet, row, col, value, kind) for every stored cell of one ``.xlsx``.

    Shared and inline strings are resolved; formula cells give their cached value;
    ``kind`` is the cell type code (``n`` when absent; null for a cell with neither
    a type nor a value).
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    names = set(archive.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in root.findall(f"{_MAIN}si")]
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    out = []
    for sheet in book.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        part = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        root = ElementTree.fromstring(archive.read(part))
        for cell in root.iter(f"{_MAIN}c"):
            match = _REF.match(cell.get("r", ""))
            if not match:
                continue
            v = cell.find(f"{_MAIN}v")
            inline = cell.find(f"{_MAIN}is")
            kind = cell.get("t") or ("n" if v is not None else None)
            if kind == "s":
                value = shared[int(v.text)] if v is not None and v.text is not None else None
            elif kind == "inlineStr":
                value = _text_of(inline) if inline is not None else None
            else:
                value = None if v is None else (v.text or "")
            out.append((workbook, sheet.get("name"), int(match.group(2)), _column_number(match.group(1)), value, kind))
    return out


def read_workbooks(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """The cell table of every ``.xlsx`` below ``path``.  ``workbook`` is the file path,
    relative to ``root`` when given."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    prefix = root.rstrip("/") + "/" if root else None

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for file_path, content in zip(pdf["path"], pdf["content"]):
                name = file_path
                if prefix:
                    name = re.sub(r"^file:", "", name)
                    name = name[len(prefix):] if name.startswith(prefix) else name
                rows.extend(workbook_cells(bytes(content), name))
            yield pd.DataFrame(rows, columns=["workbook", "sheet", "row", "col", "value", "kind"]).astype(
                {"row": "int32", "col": "int32"}
            )

    return files.select("path", "content").mapInPandas(parse, CELLS_SCHEMA)
