"""Replaying logged editing sessions into their version lists and cursors.

A session's effect depends on the order of its actions (a commit discards
the versions after the cursor), so each session is folded in ``seq`` order
with Spark's ``aggregate`` higher-order function over its sorted actions -
a JVM-side fold per session, sessions spread over all tasks.  Exact repeated
deliveries are dropped first; delivery order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLD = """
aggregate(
  acts,
  named_struct('cur', CAST(-1 AS BIGINT), 'vs', CAST(array() AS array<struct<r:bigint,c:int>>)),
  (acc, x) -> CASE
    WHEN x.action IN ('start', 'fork') THEN named_struct('cur', CAST(0 AS BIGINT),
         'vs', array(named_struct('r', CAST(x.n_rows AS BIGINT), 'c', CAST(x.n_cols AS INT))))
    WHEN x.action = 'commit' THEN named_struct('cur', acc.cur + 1,
         'vs', concat(slice(acc.vs, 1, CAST(acc.cur + 1 AS INT)),
                      array(named_struct('r', CAST(x.n_rows AS BIGINT), 'c', CAST(x.n_cols AS INT)))))
    WHEN x.action = 'undo' THEN named_struct('cur', CASE WHEN acc.cur > 0 THEN acc.cur - 1 ELSE acc.cur END,
         'vs', acc.vs)
    WHEN x.action = 'redo' THEN named_struct('cur',
         CASE WHEN acc.cur < size(acc.vs) - 1 THEN acc.cur + 1 ELSE acc.cur END, 'vs', acc.vs)
    ELSE acc END)
"""


def replay_sessions(actions: DataFrame) -> DataFrame:
    """One row per session: user, distinct actions, kept versions, cursor, undo/redo
    availability, the current version's shape and the latest action time."""
    acts = actions.dropDuplicates(["session_id", "seq"])
    per = acts.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "action", "n_rows", "n_cols"))).alias("acts"),
        F.min_by("user_id", "seq").alias("user_id"), F.count_distinct("seq").alias("actions"),
        F.max("ts").alias("last_ts"))
    state = per.withColumn("st", F.expr(FOLD))
    versions = F.size("st.vs").cast("long")
    cur = F.col("st.cur")
    current = F.when(cur >= 0, F.element_at("st.vs", (cur + 1).cast("int")))
    return state.select("session_id", "user_id", "actions", versions.alias("versions"), cur.alias("cursor"),
                        (cur > 0).alias("can_undo"), (cur < versions - 1).alias("can_redo"),
                        current["r"].alias("current_rows"), current["c"].alias("current_cols"), "last_ts")
