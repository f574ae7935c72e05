"""How filters of a corpus act on each other: what each one removes in every order they could run in.

Each filter stores the rows that fail it.  What a filter removes after a prefix of others
are its failing rows that no filter of the prefix holds, found by one left anti join for
all prefixes at once.  The order within a prefix doesn't matter, so five filters have 80
such counts, from which all 120 orders follow.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from itertools import combinations, permutations
from math import factorial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintflow.llm.tables import stored

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOSSES = ("removed", "good_lost", "toxic_lost")


def document_failures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``(row, id, part, digest, A, B, C, D)``: one row per row of ``docs``, stored, with the filters that its own text fails.

    A: under 50 words.  B: under 65 % distinct words.  C: over 5 % capital letters.  D: a
    character that prose has no use for.  A null text is empty, a null source is ''.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.coalesce(source_column, F.lit("")).alias("part"),
        text.alias("text"), F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
    )
    capitals = F.length("text") - F.length(F.translate("text", LETTERS, ""))
    return stored(rows.select(
        "row", "id", "part", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"),
        (F.size("words") < 50).alias("A"), (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("B"),
        (100 * capitals > 5 * F.length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D"),
    ))


def later_copies(rows: DataFrame) -> DataFrame:
    """The rows of ``rows(id, digest)`` whose text a row of smaller id has too; a null id comes after all others.

    They are those that aren't the first of their text.  The join is on text and id
    together, so a text that half of the rows share is spread like any other.
    """
    first = rows.groupBy("digest").agg(F.min("id").alias("first")).withColumnRenamed("digest", "text")
    return rows.join(first, (F.col("digest") == F.col("text")) & F.col("id").eqNullSafe(F.col("first")), "left_anti")


def removed_by_prefix(failing: Mapping[str, DataFrame]) -> DataFrame:
    """``(part, filter, prefix, removed, good_lost, toxic_lost)`` for every filter and set of filters before it.

    ``failing`` maps a filter's letter to its rows ``(row, part, good, toxic)``.  A prefix
    is written as its letters in order.  Counts of zero have no row.
    """
    every = reduce(DataFrame.unionByName, [df.withColumn("filter", F.lit(name)) for name, df in failing.items()])
    every = every.repartition("row")  # both sides of the join share this exchange, before prefixes multiply the rows
    prefixes = F.create_map(*(
        F.lit(x) for name in failing for x in (name, _prefixes([n for n in failing if n != name]))
    ))
    tried = every.withColumn("prefix", F.explode(F.split(prefixes[F.col("filter")], ",")))
    earlier = every.select(F.col("row").alias("failed"), F.col("filter").alias("before"))
    gone = (F.col("row") == F.col("failed")) & F.col("prefix").contains(F.col("before"))
    return tried.join(earlier, gone, "left_anti").groupBy("part", "filter", "prefix").agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))


def _prefixes(others: list[str]) -> str:
    return ",".join("".join(c) for n in range(len(others) + 1) for c in combinations(sorted(others), n))


def filter_interactions(rows: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """What each filter does at each step of every order, for each ``part`` of ``rows(part)``.

    Returns ``(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley)``: rows left after the step and removed by it; failing rows that
    earlier steps had removed; rows that fail no other filter; removed rows with a good or a
    toxic label; and what the filter removes summed over all orders.  ``failing`` maps a
    filter's letter to its rows ``(row, part, good, toxic)``.  A part without failing rows
    has zeros; an empty table gives no row.
    """
    steps = [
        {"filter_order": "".join(order), "step": n + 1, "filter": name, "prefix": "".join(sorted(order[:n]))}
        for order in permutations(sorted(failing)) for n, name in enumerate(order)
    ]
    kind = "array<struct<filter_order:string,step:int,filter:string,prefix:string>>"
    sizes = rows.groupBy("part").agg(F.count("*").alias("documents"))
    grid = sizes.withColumn("s", F.explode(F.from_json(F.lit(json.dumps(steps)), kind))).select("part", "documents", "s.*")

    counts = stored(removed_by_prefix(failing))
    last = len(failing) - 1
    orders = F.create_map(*(F.lit(x) for n in range(last + 1) for x in (n, factorial(n) * factorial(last - n))))
    totals = counts.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("prefix") == "", F.col("removed"))).alias("fails"),
        F.sum(F.when(F.length("prefix") == last, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * orders[F.length("prefix")]).alias("shapley"),
    )
    found = grid.join(counts, ["part", "filter", "prefix"], "left").join(totals, ["part", "filter"], "left").na.fill(
        0, [*LOSSES, "fails", "unique_fails", "shapley"])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")  # as many rows as there are filters
    return found.select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley",
    )


def audit_document_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`filter_interactions` of the five document filters, by source.

    Filters A to D are those of :func:`document_failures`; E removes a text that a document
    of smaller id has too.  ``labels(doc_id, quality, toxic)`` say which removed documents
    are a loss; of several labels of an id any 1 counts, a null one doesn't.  Rows that
    repeat an id are judged one by one.
    """
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = document_failures(docs)
    failing = {name: rows.where(name) for name in "ABCD"} | {"E": later_copies(rows)}

    def labelled(df: DataFrame) -> DataFrame:
        flags = [F.coalesce(F.col(c) == 1, F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
        return df.select("row", "id", "part").join(known, "id", "left").select("row", "part", *flags)

    return filter_interactions(rows, {name: stored(labelled(df)) for name, df in failing.items()})
