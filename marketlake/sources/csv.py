"""Headed CSV sources and the raw landing.

``scan_csv`` reads a headed, RFC 4180 quoted CSV into rows bound by header name
(never by position): every field is read as text, the landing's null tokens
become null, and columns are cast to the declared raw types.  Quoted commas,
doubled quotes, line breaks and surrounding spaces are kept.  Many tasks read
a large file side by side, also where records hold line breaks: whether a line
begins a record follows from the number of quotes before it.

``land_raw_tables`` walks the nine-entry manifest: each present file replaces
its raw table (rows and schema) through the versioned table store, stamped
with a fresh ``_ingest_seq`` increasing in file order; a missing file is
reported as skipped and its earlier table is left untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import NULL_TOKENS, RAW_SCHEMAS, SOURCE_MANIFEST
from marketlake.session import staged
from marketlake.sources.tablestore import TableStore

CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "inferSchema": "false",
                    "mode": "FAILFAST"}

#: Positions set aside for each file of a folder: a million parts of 2 ** 33 lines.
FILE_POSITIONS = 2 ** 53

# Options that write RFC 4180 quoting and keep surrounding spaces.
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def mark_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find where the record of each line starts, for a part of a file that one task reads.

    The part may begin inside quotes.  ``start0`` is the answer if it does not, ``start1`` if it does,
    and -1 where the record began in an earlier part.  ``odd`` says whether the number of quotes up to
    the end of the line is odd.
    """
    odd, last = 0, (-1, -1)
    for batch in batches:
        if not batch.num_rows:
            continue
        position, quotes = batch["position"].to_numpy(), pc.count_substring(batch["value"], '"').to_numpy()
        after = (odd + np.cumsum(quotes)) % 2
        before = (after + quotes) % 2
        starts = [np.maximum.accumulate(np.where(before == k, position, last[k])) for k in (0, 1)]
        odd, last = int(after[-1]), tuple(int(s[-1]) for s in starts)
        yield pa.RecordBatch.from_arrays(
            [batch["position"], batch["value"], pa.array(after.astype("int32")), *map(pa.array, starts)],
            ["position", "value", "odd", "start0", "start1"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a headed CSV file, or of a folder of them, as ``position, record``.

    ``position`` rises in file order.  Quotes may stand in quoted fields only, as RFC 4180 has it.
    """
    read = spark.read.option("lineSep", "\n")
    lines = reduce(DataFrame.unionAll, (
        read.text(file).select((F.monotonically_increasing_id() + F.lit(k * FILE_POSITIONS)).alias("position"), "value")
        for k, file in enumerate(sorted(read.text(path).inputFiles()))))
    lines = staged(lines.mapInArrow(mark_lines, "position long, value string, odd int, start0 long, start1 long"), "csv-lines")
    lines = lines.withColumn("part", F.shiftright("position", 33))
    parts = lines.groupBy("part").agg(
        F.max_by("odd", "position").alias("odd"), F.max("start0").alias("start0"), F.max("start1").alias("start1"),
        F.min_by(F.col("value").endswith("\r"), "position").alias("returns")).orderBy("part").collect()
    begins, file = [], None
    for part in parts:
        if part["part"] // (FILE_POSITIONS >> 33) != file:
            file, inside, start, returns = part["part"] // (FILE_POSITIONS >> 33), 0, -1, part["returns"]
        begins.append((part["part"], inside, start, returns))
        start = max(start, part["start1"] if inside else part["start0"])
        inside ^= part["odd"]
    begins = spark.createDataFrame(begins, "part long, inside int, open long, returns boolean")
    lines = lines.join(F.broadcast(begins), "part").select(
        "position", "value", "returns", (F.col("odd") == F.col("inside")).alias("ends"),
        F.greatest("open", F.when(F.col("inside") == 1, F.col("start1")).otherwise(F.col("start0"))).alias("start"))
    alone = (F.col("start") == F.col("position")) & F.col("ends")
    text = F.transform(F.array_sort(F.collect_list(F.struct("position", "value"))), lambda line: line["value"])
    longer = lines.where(~alone).groupBy("start", "returns").agg(F.array_join(text, "\n").alias("value"))
    records = lines.where(alone).select("start", "returns", "value").unionAll(longer.select("start", "returns", "value"))
    record = F.when(F.col("returns"), F.regexp_replace("value", r"\r\z", "")).otherwise(F.col("value"))
    return records.where(F.col("start") % FILE_POSITIONS != 0).select(
        F.col("start").alias("position"), record.alias("record")).where("record <> ''")


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, null_tokens=NULL_TOKENS,
             multi_line: bool = True, position: str | None = None) -> DataFrame:
    """Rows of a headed CSV bound by header name and cast to ``schema``.

    Columns of ``schema`` absent from the header fail the read; extra columns
    are ignored.  Numbers that do not parse fail the read (ANSI casts).
    ``position`` names an added column of unique numbers that rise in file order.
    Sources without line breaks in fields are read faster with ``multi_line`` off.
    """
    text = (spark.read.options(**CSV_READ_OPTIONS)
            .option("multiLine", "true" if multi_line else "false").csv(path))
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    if multi_line:
        fields = ", ".join(f"`{c.replace('`', '``')}` string" for c in text.columns)
        options = {k: v for k, v in CSV_READ_OPTIONS.items() if k in ("quote", "escape", "mode")}
        parsed = F.from_csv("record", fields, options | {"multiLine": "true", "lineSep": "\n"})
        text = csv_records(spark, path).select(F.col("position").alias("__position"), parsed.alias("__row")).select("__position", "__row.*")
    else:
        text = text.withColumn("__position", F.monotonically_increasing_id())
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        value = F.when(~c.isin(*null_tokens), c)
        if not isinstance(f.dataType, T.StringType):
            value = value.cast(f.dataType)
        cols.append(value.alias(f.name))
    return text.select(*cols, *([F.col("__position").alias(position)] if position else []))


def land_csv(spark: SparkSession, store: TableStore, path: str, table: str,
             multi_line: bool = True) -> int:
    """Replace one raw table with the records of one CSV file; returns rows landed."""
    schema = RAW_SCHEMAS[table]
    source_fields = T.StructType([f for f in schema.fields if f.name != "_ingest_seq"])
    rows = scan_csv(spark, path, source_fields, multi_line=multi_line,
                    position="_ingest_seq" if "_ingest_seq" in schema.fieldNames() else None)
    published = store.publish(table, rows)
    return spark.read.parquet(published).count()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system its path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


LANDING_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("n_rows", T.LongType())])


def land_raw_tables(spark: SparkSession, source_dir: str, store: TableStore,
                    manifest: dict[str, str] | None = None) -> DataFrame:
    """Land every manifest entry found in ``source_dir``; one status row per entry.

    status is 'loaded' with the rows landed, or 'skipped' (n_rows null) when
    the file is missing, in which case the earlier table stays as it was.
    """
    manifest = SOURCE_MANIFEST if manifest is None else manifest
    report = []
    for file_name, table in manifest.items():
        path = f"{source_dir.rstrip('/')}/{file_name}"
        if not path_exists(spark, path):
            report.append((table, "skipped", None))
            continue
        report.append((table, "loaded", land_csv(spark, store, path, table)))
    return spark.createDataFrame(report, LANDING_SCHEMA)


def replace_table(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    """Replace a raw table's rows and schema with those of ``df``; returns the table read back.

    The new rows are written as a new version, so even a target read by ``df``
    itself is never destroyed; no earlier row or column survives.
    """
    store.publish(table, df)
    return store.read(table)
