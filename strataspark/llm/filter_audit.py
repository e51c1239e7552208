"""What each filter of a cleaning chain removes, in every order the filters could run in.

A document is described by the set of filters that it fails. In a given order, the first of them
removes it. Orders are numbered as in a dictionary (by their Lehmer rank), so all orders with the
same beginning are neighbours: for each set of failures, the orders in which a certain filter
removes the document at a certain step form a few intervals. Counts are added at the start of an
interval and taken off after its end; running sums then give the totals of all orders. So the
work after counting depends on the number of parts, not on the number of documents.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def removal_intervals(n: int) -> list[tuple[int, int, int, int, int]]:
    """(failures, step, filter, first, end) for ``n`` filters: documents that fail the filters of
    the bit set ``failures`` are removed by ``filter`` at ``step`` in the orders from rank
    ``first`` to before ``end``."""
    found = []

    def extend(prefix: tuple[int, ...], first: int) -> None:
        size = factorial(n - len(prefix) - 1)
        for i, f in enumerate(sorted(set(range(n)) - set(prefix))):
            start = first + i * size
            others = [g for g in range(n) if g not in prefix and g != f]
            for chosen in range(1 << len(others)):
                failures = 1 << f | sum(1 << g for k, g in enumerate(others) if chosen >> k & 1)
                found.append((failures, len(prefix) + 1, f, start, start + size))
            if size > 1 or len(prefix) + 1 < n:
                extend((*prefix, f), start)

    extend((), 0)
    return found


def audit_filters(docs: DataFrame, filters: list[str], part: str = "part", losses: list[str] | None = None) -> DataFrame:
    """Removals by each filter in every order, for each value of ``part``.

    ``docs`` has a boolean column for each of ``filters`` (true: fails; null: passes), which are
    up to 6 names in ascending order, and for each of ``losses`` (null: false), documents whose
    removal is counted apart. Returns a row for each part, order and step:

    ``part``, ``filter_order`` (the names joined), ``step`` (from 1) and ``filter``, then
    ``kept`` after the step, ``removed`` at it, ``redundant`` (fail this filter, but an earlier
    one removed them), ``unique_fails`` (fail no other filter), ``<loss>_lost`` for each of
    ``losses`` (removed here), and ``shapley`` (what the filter removes in all orders together).

    A null ``part`` counts as the empty string. Rows are counted as they are, repeats included.
    Parts come from the data, so an empty table gives no rows. Other columns are ignored.
    """
    losses, n = losses or [], len(filters)
    if not 1 <= n <= 6 or filters != sorted(set(filters)):
        raise ValueError("filters must be 1 to 6 distinct names in ascending order")
    spark = docs.sparkSession
    failures = sum((F.coalesce(F.col(f"`{name}`").cast("int"), F.lit(0)) * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    lost = [f"_lost{i}" for i in range(len(losses))]
    amounts = ["n", *lost]
    counts = docs.groupBy(F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), failures.alias("failures")).agg(
        F.count("*").alias("n"), *[F.count_if(F.col(f"`{name}`")).alias(alias) for name, alias in zip(losses, lost, strict=True)]
    )
    # One row for each part, order and step, with zeros, to which the changes are added.
    orders = [("".join(filters[f] for f in order), rank, order) for rank, order in enumerate(permutations(range(n)))]
    steps = spark.createDataFrame([(name, rank, k + 1, f) for name, rank, order in orders for k, f in enumerate(order)], "filter_order string, rank int, step int, f int")
    totals = counts.groupBy("part").agg(
        F.sum("n").alias("total"),
        F.array(*[F.sum(F.when(F.col("failures").bitwiseAND(1 << i) != 0, F.col("n")).otherwise(0)) for i in range(n)]).alias("fails"),
        F.array(*[F.sum(F.when(F.col("failures") == 1 << i, F.col("n")).otherwise(0)) for i in range(n)]).alias("only"),
    )
    intervals = spark.createDataFrame(removal_intervals(n), "failures int, step int, f int, first int, end int")
    removals = counts.join(F.broadcast(intervals), "failures")
    ends = F.explode(F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign"))))
    changes = removals.select("part", "step", *amounts, ends.alias("at")).groupBy("part", "step", "at.rank").agg(*[F.sum(F.col("at.sign") * F.col(a)).alias(a) for a in amounts])
    grid = totals.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1)))).join(F.broadcast(steps), "rank")
    across = W.partitionBy("part", "step").orderBy("rank").rowsBetween(W.unboundedPreceding, 0)
    summed = grid.join(changes, ["part", "step", "rank"], "left").withColumns({a: F.sum(F.coalesce(a, F.lit(0))).over(across) for a in amounts})
    within = W.partitionBy("part", "rank").orderBy("step").rowsBetween(W.unboundedPreceding, 0)
    return summed.select(
        "part",
        "filter_order",
        "step",
        F.element_at(F.array(*map(F.lit, filters)), F.col("f") + 1).alias("filter"),
        (F.col("total") - F.sum("n").over(within)).alias("kept"),
        F.col("n").alias("removed"),
        (F.get("fails", "f") - F.col("n")).alias("redundant"),
        F.get("only", "f").alias("unique_fails"),
        *[F.col(alias).alias(f"{name}_lost") for name, alias in zip(losses, lost, strict=True)],
        F.sum("n").over(W.partitionBy("part", "f")).alias("shapley"),
    )


_WORDS = r"filter(split(body, '[\\x20\\x09-\\x0D]+'), w -> w <> '')"


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five filters each row of ``docs`` (``doc_id``, ``text``, ``lang``) fails.

    A: fewer than 100 words. B: under 80 % of the words are distinct. C: over 10 % of the
    characters are capitals A-Z. D: holds one of ``#$%&*|``. E: a document with a smaller
    ``doc_id`` has the same text. Returns ``part`` (the language), ``A`` to ``E``, and ``good``
    and ``toxic`` from ``labels`` (``doc_id``, ``quality``, ``toxic``; of repeated labels, a 1
    counts). A null text is an empty one; a null ``doc_id`` comes after all others, unlabelled.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string").alias("part"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("body"))
    measured = rows.select(
        "doc_id",
        "part",
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place"),
        F.unhex(F.sha2(F.col("body").cast("binary"), 256)).alias("digest"),
        F.expr(f"transform(array({_WORDS}), w -> struct(size(w) as n, size(array_distinct(w)) as n_distinct))[0]").alias("words"),
        F.expr("100L * regexp_count(body, '[A-Z]') > 10L * length(body)").alias("C"),
        F.expr("body rlike '[#$%&*|]'").alias("D"),
    ).withColumns({"A": F.expr("words.n < 100"), "B": F.expr("100L * words.n_distinct < 80L * words.n")})
    # The first of each text is found by its own key, so that no task gets all copies of a text.
    first = measured.groupBy("digest").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found = measured.join(first, ["digest", "place"], "left").join(marks, "doc_id", "left")
    return found.select("part", "A", "B", "C", "D", F.col("first").isNull().alias("E"), "good", "toxic")
