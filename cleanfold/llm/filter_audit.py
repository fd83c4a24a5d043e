"""How filters interact: what each one removes at every place in every order of them.

Each document is reduced to the set of filters it fails, as bits of one number.  Whether a text repeats an earlier
one needs other rows: a left semi join on hash, exact text and a smaller key.  Its other
side holds each repeated text once, with the smallest key, and texts with very many copies are
dealt over several tasks.  Counts of the few combinations of failures then answer for every order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cleanfold.llm.links import stored

#: Texts that hold more than one in this many rows are dealt over several tasks, so there are fewer than this.
HEAVY_SHARE = 1000


def text_failures(text: str = "text") -> dict[str, Column]:
    """Common checks of raw text, each true where a document fails.

    A: fewer than 200 words.  B: under half of the words are distinct.  C: over 2 % of the characters are capital
    letters from A to Z.  D: holds one of ``#$%&*|``.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(content, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(content) - F.length(F.regexp_replace(content, "[A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.length(content), "D": content.rlike("[#$%&*|]")}


def repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(key, text, hash, ...)`` whose text another row with a smaller key has.

    A row without a key repeats nothing and is repeated by nothing.
    """
    firsts = stored(docs.groupBy("hash", "text").agg(F.min("key").alias("least"), F.count("*").alias("copies"))
                    .where("copies > 1"), "repeated_texts")
    rows = docs.count()
    # Of equal hashes with different texts the larger number of pieces counts for both.
    heavy = F.broadcast(firsts.where(F.col("copies") * HEAVY_SHARE > rows)
                        .groupBy("hash").agg(F.ceil(F.max("copies") * HEAVY_SHARE / rows).alias("pieces")))
    pieces = F.coalesce("pieces", F.lit(1))
    left = docs.join(heavy, "hash", "left").withColumn("piece", F.pmod(F.xxhash64("key"), pieces)).drop("pieces").alias("own")
    right = (firsts.join(heavy, "hash", "left")
             .select("hash", "text", "least", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("piece")).alias("other"))
    same = [F.col(f"own.{c}") == F.col(f"other.{c}") for c in ("hash", "text", "piece")]
    return left.join(right, [*same, F.col("other.least") < F.col("own.key")], "left_semi")


def filter_interactions(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], repeated: str = "E",
                        flags: dict[str, Column] | None = None, key: str = "doc_id", text: str = "text",
                        part: str = "source") -> DataFrame:
    """One row for each part, order of the filters and step, with counts of the part's documents at that step.

    ``failures`` maps filter names to conditions over ``docs`` under which a document fails, null meaning it passes;
    the filter ``repeated`` fails texts that a row with a smaller key has, removed or not.  Names are one character long, so that
    ``filter_order`` spells an order.  The counts are ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter but removed before), ``unique_fails`` (failing only its filter) and, for each of
    ``flags`` (conditions over ``labels``), ``<flag>_lost`` among the removed.  ``shapley`` adds up what the filter removes over all orders.

    A null text counts as empty and a null part as ``''``.  A key with several rows of labels has a flag if
    one of them does; rows with equal keys count one by one.  A table without rows gives none.
    """
    flags, names = flags or {}, [*failures, repeated]
    bit = {name: 1 << i for i, name in enumerate(names)}
    content = F.coalesce(F.col(text), F.lit(""))
    own = [F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.xxhash64(content).alias("hash")]
    fails = sum((F.coalesce(failed, F.lit(False)).cast("int") * bit[name] for name, failed in failures.items()), F.lit(0))
    known = docs.select(*own, fails.alias("fails"), F.lit(1).alias("rows"))
    again = (repeats(docs.select(*own, content.alias("text")))
             .select("key", "part", "hash", F.lit(bit[repeated]).alias("fails"), F.lit(0).alias("rows")))
    graded = known.union(again).groupBy("key", "part", "hash").agg(F.bit_or("fails").alias("fails"), F.sum("rows").alias("rows"))
    flagged = labels.groupBy(F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("labelled"), *(F.max(F.coalesce(f, F.lit(False)).cast("int")).alias(f"is_{name}") for name, f in flags.items()))
    counts = {"n": F.sum("rows")} | {name: F.sum(F.col("rows") * F.coalesce(f"is_{name}", F.lit(0))) for name in flags}
    sets = (graded.join(flagged, "key", "left").groupBy("part", "fails").agg(*(c.alias(name) for name, c in counts.items())))

    # A filter's place matters only through the set of filters before it.
    places = [F.struct(F.lit(b).alias("bit"), F.lit(before).alias("before"),
                       F.lit(factorial(before.bit_count()) * factorial(len(names) - 1 - before.bit_count())).alias("orders"))
              for b in bit.values() for before in range(1 << len(names)) if not before & b]
    earlier, failing = F.col("fails").bitwiseAND(F.col("before")) != 0, F.col("fails").bitwiseAND(F.col("bit")) != 0

    def count(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    at_place = (sets.select("*", F.explode(F.array(*places)).alias("place")).select("*", "place.*").groupBy("part", "bit", "before", "orders")
                .agg(count(~failing & ~earlier).alias("kept"), count(failing & ~earlier).alias("removed"),
                     count(failing & earlier).alias("redundant"), count(F.col("fails") == F.col("bit")).alias("unique_fails"),
                     *(count(failing & ~earlier, of=name).alias(f"{name}_lost") for name in flags))
                .withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit"))))
    steps = [("".join(order), i + 1, bit[name], sum(bit[before] for before in order[:i]))
             for order in permutations(names) for i, name in enumerate(order)]
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, bit int, before int")
    return at_place.join(F.broadcast(steps), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *(f"{name}_lost" for name in flags), "shapley")
