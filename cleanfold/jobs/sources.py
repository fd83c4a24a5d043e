"""Import, export and save jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanfold.functions.columns import columns_of, nan_to_null
from cleanfold.functions.text import strip_ws
from cleanfold.operators.columns import convert_cells
from cleanfold.operators.rows import remove_duplicates
from cleanfold.session import scratch_path
from cleanfold.sources.delimited import export_delimited, import_cells, null_missing_words, read_delimited, save_dataset
from cleanfold.sources.tables import read_table
from cleanfold.sources.versions import VersionStore


def upload_import(spark: SparkSession, folder: str) -> DataFrame:
    """The uploaded cells imported: missing words nulled, one type per column, an
    untouched raw copy kept, and the typed table stored as version 0."""
    cells = read_table(spark, folder, "pos_upload")
    root = scratch_path(spark, "datasets", "pos_upload")
    cells.write.mode("errorifexists").parquet(f"{root}/raw")
    raw = spark.read.parquet(f"{root}/raw")
    store = VersionStore(spark, f"{root}/history")
    return store.start(import_cells(raw, key="line_no"), "import")


def receipts_export(spark: SparkSession, folder: str, fmt: str = "csv") -> DataFrame:
    """The receipts written as delimited text with a header, read back as text."""
    df = read_table(spark, folder, "receipts")
    path = export_delimited(df, scratch_path(spark, "exports", "receipts"), fmt)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in df.columns])
    return read_delimited(spark, path, fmt, schema)


def receipts_save(spark: SparkSession, folder: str) -> DataFrame:
    """Save as a new dataset (refused if it exists), then save over it."""
    df = read_table(spark, folder, "receipts")
    target = scratch_path(spark, "saved", "receipts")
    save_dataset(df, target, "save_as", scratch_path(spark, "staging"))
    return save_dataset(spark.read.parquet(target), target, "save", scratch_path(spark, "staging"))


UPLOAD_TYPES = {"order_date": "datetime", "quantity": "numeric", "unit_price": "numeric", "sale_price": "numeric", "tax": "numeric",
                "is_rush": "boolean"}


def upload_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The upload as a typed sales table without repeated lines, stored as the dataset's next version.

    ``store_id`` is the store with the line's code; ``failed`` lists the columns whose cell didn't convert.  The number
    of such cells in each column is logged.
    """
    lines = remove_duplicates(read_table(spark, folder, "pos_upload"), order_by="line_no")
    cells = null_missing_words(lines.withColumns({n: strip_ws(F.col(n)) for n in columns_of(lines, "text")}))
    report: dict = {}
    typed = convert_cells(cells, UPLOAD_TYPES, report=report)
    code = lambda n: F.lower(strip_ws(F.col(n)))
    stores = read_table(spark, folder, "stores").groupBy(code("store_code").alias("code")).agg(F.min("store_id").alias("store_id"))
    typed = typed.join(stores, code("store_code") == F.col("code"), "left").select(
        "line_no", "invoice_no", "store_code", "store_id", "customer_ref", "order_date", "product_name", "category", "quantity",
        "unit_price", "sale_price", "tax", "is_rush", "notes", "source_system", "failed")
    store = VersionStore(spark, scratch_path(spark, "datasets", "pos_upload"))
    store.start(read_table(spark, folder, "pos_upload"), "import")
    cleaned = store.commit(typed, "clean_upload")
    logging.getLogger(__name__).info("cells that failed to convert: %s", report["failed"].get)
    return cleaned


def receipts_export_parts(spark: SparkSession, folder: str, fmt: str = "csv") -> DataFrame:
    """The receipts as a folder of delimited files, read back in their own types; empty fields are null."""
    df = read_table(spark, folder, "receipts")
    cells = nan_to_null(df).withColumns({n: F.nullif(n, F.lit("")) for n in columns_of(df, "text")})
    path = export_delimited(cells, scratch_path(spark, "exports", "receipts"), fmt)
    text = T.StructType([T.StructField(n, T.StringType()) for n in df.columns])
    return read_delimited(spark, path, fmt, text).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema])



# Equivalent standard SQL stating what the import above returns on these tables (every column keeps
# text there, so only the missing-value words change).
_MISSING = "'', '#N/A', '#NA', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', '-NaN', 'nan', '-nan', 'None', 'n/a', 'null'"
UPLOAD_CELLS_IMPORTED_SQL = "SELECT line_no, " + ", ".join(
    f"CASE WHEN {n} IN ({_MISSING}) THEN NULL ELSE {n} END AS {n}"
    for n in ("invoice_no", "store_code", "customer_ref", "order_date", "product_name", "category", "quantity",
              "unit_price", "sale_price", "tax", "is_rush", "notes", "source_system")) + " FROM pos_upload"
