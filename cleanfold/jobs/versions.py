"""Version-history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfold.plans.history import replay_sessions
from cleanfold.session import scratch_path
from cleanfold.sources.tables import read_table
from cleanfold.sources.versions import VersionStore


def receipts_version_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Commit, undo and redo over the receipts, then list the kept versions."""
    store = VersionStore(spark, scratch_path(spark, "datasets", "receipts"))
    cur = store.start(read_table(spark, folder, "receipts"), "import")
    cur = store.commit(cur.where(~(F.col("quantity") < 0) | F.col("quantity").isNull()), "drop returns")
    store.commit(cur.drop("note"), "drop note")
    store.undo()
    store.redo()
    cur = store.undo()
    store.commit(cur.where(F.col("store_id") == 7), "store 7")
    rows = []
    for i in range(len(store.paths)):
        v = store.version(i)
        rows.append((i, v.count(), len(v.columns), i == store.cursor, store.can_undo, store.can_redo))
    return spark.createDataFrame(rows, "version int, rows bigint, cols int, is_current boolean, "
                                       "can_undo boolean, can_redo boolean")


def receipts_fork(spark: SparkSession, folder: str) -> DataFrame:
    """Two histories after one was forked off the other: the versions each keeps and where it stands."""
    df = read_table(spark, folder, "receipts")
    source = VersionStore(spark, scratch_path(spark, "datasets", "source"))
    source.start(df, "import")
    positive = source.commit(df.where(~F.coalesce(F.col("quantity") < 0, F.lit(False))), "no returns")
    source.commit(positive.drop("note"), "no notes")
    source.undo()
    copy = source.fork(scratch_path(spark, "datasets", "copy"))
    copy.commit(copy.current().where("store_id = 7"), "store 7")
    source.redo()
    for _ in range(2):
        if copy.can_undo:
            copy.undo()
    rows = [(name, i, store.version(i).count(), len(store.version(i).columns), i == store.cursor)
            for name, store in (("source", source), ("copy", copy)) for i in range(len(store.paths))]
    return spark.createDataFrame(rows, "history string, version int, rows bigint, cols int, is_current boolean")


def history_replay(spark: SparkSession, folder: str) -> DataFrame:
    return replay_sessions(read_table(spark, folder, "history_actions"))


# Equivalent standard SQL stating what the version walk above keeps.
KEPT_VERSIONS_SQL = """WITH v1 AS (SELECT * FROM receipts WHERE NOT (quantity < 0) OR quantity IS NULL)
SELECT 0 AS version, (SELECT count(*) FROM receipts) AS rows, 18 AS cols, false AS is_current, true AS can_undo, false AS can_redo
UNION ALL SELECT 1, (SELECT count(*) FROM v1), 18, false, true, false
UNION ALL SELECT 2, (SELECT count(*) FROM v1 WHERE store_id = 7), 18, true, true, false"""

FORKED_HISTORIES_SQL = """WITH v1 AS (SELECT * FROM receipts WHERE NOT (quantity < 0) OR quantity IS NULL)
SELECT 'source' AS history, 0 AS version, (SELECT count(*) FROM receipts) AS rows, 18 AS cols, false AS is_current
UNION ALL SELECT 'source', 1, (SELECT count(*) FROM v1), 18, false
UNION ALL SELECT 'source', 2, (SELECT count(*) FROM v1), 17, true
UNION ALL SELECT 'copy', 0, (SELECT count(*) FROM v1), 18, true
UNION ALL SELECT 'copy', 1, (SELECT count(*) FROM v1 WHERE store_id = 7), 18, false"""

SESSION_REPLAY_SQL = """WITH RECURSIVE a AS (SELECT DISTINCT ON (session_id, seq) * FROM history_actions ORDER BY session_id, seq),
n AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS k FROM a),
r(session_id, k, cur, vs) AS (
  SELECT session_id, 0, CAST(-1 AS BIGINT), CAST([] AS STRUCT(r BIGINT, c INTEGER)[]) FROM (SELECT DISTINCT session_id FROM n)
  UNION ALL
  SELECT r.session_id, r.k + 1,
    CASE WHEN n.action IN ('start', 'fork') THEN 0 WHEN n.action = 'commit' THEN r.cur + 1
         WHEN n.action = 'undo' THEN CASE WHEN r.cur > 0 THEN r.cur - 1 ELSE r.cur END
         WHEN n.action = 'redo' THEN CASE WHEN r.cur < len(r.vs) - 1 THEN r.cur + 1 ELSE r.cur END ELSE r.cur END,
    CASE WHEN n.action IN ('start', 'fork') THEN [{'r': CAST(n.n_rows AS BIGINT), 'c': CAST(n.n_cols AS INTEGER)}]
         WHEN n.action = 'commit' THEN list_concat(r.vs[1:r.cur + 1], [{'r': CAST(n.n_rows AS BIGINT), 'c': CAST(n.n_cols AS INTEGER)}])
         ELSE r.vs END
  FROM r JOIN n ON n.session_id = r.session_id AND n.k = r.k + 1),
fin AS (SELECT DISTINCT ON (session_id) * FROM r ORDER BY session_id, k DESC),
meta AS (SELECT session_id, arg_min(user_id, seq) AS user_id, count(DISTINCT seq) AS actions, max(ts) AS last_ts
  FROM history_actions GROUP BY session_id)
SELECT fin.session_id, meta.user_id, meta.actions, CAST(len(vs) AS BIGINT) AS versions, cur AS cursor,
  cur > 0 AS can_undo, cur < len(vs) - 1 AS can_redo,
  CASE WHEN cur >= 0 THEN vs[cur + 1].r END AS current_rows, CASE WHEN cur >= 0 THEN vs[cur + 1].c END AS current_cols,
  meta.last_ts FROM fin JOIN meta USING (session_id)"""

SESSION_STATE_SQL = ("SELECT session_id, versions, cursor, current_rows, current_cols, actions FROM ("
                     + SESSION_REPLAY_SQL + ")")
