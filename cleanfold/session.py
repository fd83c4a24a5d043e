"""Session settings the library reads or scopes, never assumes.

The library does not create sessions.  It reads the shared checkpoint folder
that the cluster names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``), and it scopes the parser settings it needs
(double-quoted identifiers) to the statements that need them.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written versions.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; it must be
    set.  A session in local mode without the setting gets a fresh folder of
    its own machine, which is then also used for ``DataFrame.checkpoint``.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path under the checkpoint folder."""
    tail = "/".join(p.strip("/") for p in parts if p)
    return f"{checkpoint_root(spark)}/cleanfold/{tail}/{uuid.uuid4().hex}" if tail \
        else f"{checkpoint_root(spark)}/cleanfold/{uuid.uuid4().hex}"


@contextlib.contextmanager
def sql_settings(spark: SparkSession, **settings):
    """Temporarily set session settings, restoring the previous values."""
    old = {}
    for k, v in settings.items():
        key = k if "." in k else k
        try:
            old[key] = spark.conf.get(key)
        except Exception:
            old[key] = None
        spark.conf.set(key, str(v).lower() if isinstance(v, bool) else str(v))
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def double_quoted(spark: SparkSession):
    """Parse ``"name"`` as an identifier, as standard SQL does."""
    return sql_settings(spark, **{"spark.sql.ansi.enabled": True,
                                  "spark.sql.ansi.doubleQuotedIdentifiers": True})


def checkpoint(df):
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, kind: str):
    """Write a table to the shared checkpoint folder and read it again: a cut of lineage in compact form."""
    path = scratch_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
