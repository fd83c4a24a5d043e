"""Cleaning of arriving rows by fills and outlier bounds learned once from earlier rows.

What is learned is stored beside the results and read again after a stop, so new data never shifts
the rules, and a row's result doesn't depend on the batch it arrives in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfold.functions.columns import c, nan_to_null
from cleanfold.functions.quantiles import linear_quantiles
from cleanfold.functions.stats import mode_values
from cleanfold.functions.text import strip_ws
from cleanfold.operators.rows import remove_duplicates
from cleanfold.session import stored
from cleanfold.streaming.profiles import arriving

RULES = "column_name string, fill_number double, fill_text string, lower double, upper double"


def learn_rules(past: DataFrame, numbers: list[str], texts: list[str], threshold: float = 1.5) -> DataFrame:
    """One row per column: the median or most frequent value to fill gaps with, and a number's bounds.

    Text is stripped of outer white space first.  Bounds lie ``threshold`` interquartile ranges outside the
    quartiles of the filled values; a column without spread has none, and one without values has no rule.
    """
    data = stored(nan_to_null(past).select(*[c(n).cast("double").alias(n) for n in numbers], *[strip_ws(c(n)).alias(n) for n in texts]), "past")
    medians = {n: m for n, (m,) in linear_quantiles(data, {n: c(n) for n in numbers}, [0.5]).items() if m is not None}
    quartiles = linear_quantiles(data, {n: F.coalesce(c(n), F.lit(m)) for n, m in medians.items()}, [0.25, 0.75])
    rules = []
    for n, (q1, q3) in quartiles.items():
        reach = threshold * (q3 - q1)
        rules.append((n, medians[n], None, *((q1 - reach, q3 + reach) if reach else (None, None))))
    rules += [(n, None, mode, None, None) for n, mode in mode_values(data, texts).items() if mode is not None]
    return past.sparkSession.createDataFrame(rules, RULES)


def apply_rules(df: DataFrame, rules: list, numbers: list[str], texts: list[str]) -> DataFrame:
    """Strip, fill and clip the columns; ``filled`` and ``clipped`` name those whose cell was changed so, in table order."""
    by_name = {r["column_name"]: r for r in rules}
    out, filled, clipped = {}, [], []
    for n in [n for n in df.columns if n in {*numbers, *texts}]:
        value = F.nanvl(c(n).cast("double"), F.lit(None).cast("double")) if n in numbers else strip_ws(c(n))
        rule = by_name.get(n)
        if rule:
            fill = F.lit(rule["fill_number"] if n in numbers else rule["fill_text"])
            filled.append(F.when(value.isNull(), F.lit(n)))
            value = F.coalesce(value, fill)
            if rule["lower"] is not None:
                bounded = F.least(F.greatest(value, F.lit(rule["lower"])), F.lit(rule["upper"]))
                clipped.append(F.when(F.abs(bounded - value) > 1e-9, F.lit(n)))
                value = bounded
        out[n] = value
    names = lambda found: F.array_compact(F.array(*found, F.lit(None).cast("string")))
    return df.select(*[out[n].alias(n) if n in out else c(n) for n in df.columns], names(filled).alias("filled"), names(clipped).alias("clipped"))


def _stored_rules(spark: SparkSession, path: str, learn) -> list:
    """The rules under ``path``, learned and stored there if no earlier run has."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        # One file, which appears whole or not at all.
        learn().coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(RULES).parquet(path).collect()


def clean_arrivals(past: DataFrame, source: str, is_new: Column, root: str, numbers: list[str], texts: list[str], key: str,
                   files_per_batch: int = 1, pattern: str | None = None) -> DataFrame:
    """Clean the rows arriving in the folder ``source`` for which ``is_new`` holds, by rules learned from ``past``.

    Of rows that are equal in every column but ``key`` (NaN and null are equal) only the one with the smallest key counts,
    whichever batch it comes in: batches keep a digest of the original row, by which copies are told when the result is read.
    Called again with the same ``root``, it keeps the stored rules and goes on with the files that came since.
    """
    spark, schema = past.sparkSession, past.schema
    rules = _stored_rules(spark, f"{root}/rules", lambda: learn_rules(remove_duplicates(nan_to_null(past), order_by=key), numbers, texts))
    cells = F.struct(*[c(n).cast("string").alias(n) for n in past.columns if n != key])

    def cleaned(rows: DataFrame) -> DataFrame:
        rows = nan_to_null(rows)
        return apply_rules(rows.withColumn("_original", F.sha2(F.to_json(cells), 256)), rules, numbers, texts)

    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned(batch).write.mode("overwrite").parquet(f"{root}/rows/batch={batch_id}")

    query = arriving(spark, source, schema, files_per_batch, pattern).where(is_new).writeStream.foreachBatch(write) \
        .option("checkpointLocation", f"{root}/_checkpoints/rows").trigger(availableNow=True).start()
    query.awaitTermination()
    rows = spark.read.schema(cleaned(spark.createDataFrame([], schema)).schema).parquet(f"{root}/rows")
    first = rows.groupBy("_original").agg(F.min(c(key)).alias("_first"))
    return rows.join(first.withColumnRenamed("_original", "_of"), (F.col("_original") == F.col("_of")) & (c(key) == F.col("_first"))) \
        .drop("_original", "_of", "_first", "batch")
