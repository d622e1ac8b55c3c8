"""Which products to offer a customer next, from what customers with similar purchases bought."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Likenesses and purchases that one task holds, and terms and scores that it adds up at a time.
LIKENESSES, PURCHASES, TERMS, SCORES = 1 << 22, 1 << 21, 1 << 21, 1 << 17
#: A table of all pairs is filled if at least one in so many of its places is used.
SPARSE = 4
#: Scores are kept in whole millionths, so that equal ones are ties.
STEPS = 1_000_000


def owned_products(sales: DataFrame) -> DataFrame:
    """Each product that a customer ever bought, once.

    A customer's products follow one another, which keeps stored and shuffled copies small.
    """
    known = sales.where("customer_id is not null and product_id is not null")
    return known.groupBy("customer_id").agg(F.collect_set("product_id").alias("products")).select("customer_id", F.explode("products").alias("product_id"))


def customer_groups(owned: DataFrame, parts: int = 1) -> int:
    """Into how many groups customers are dealt, so that a task holds few enough purchases and each core has work."""
    return max(1, ceil(owned.count() / PURCHASES), ceil(owned.sparkSession.sparkContext.defaultParallelism / parts))


def group_of_customer(groups: int) -> F.Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int").alias("group")


def by_customer(owned: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Customers and products in order, and where each customer's rows start and end."""
    customer, product = owned["customer_id"].to_numpy(), owned["product_id"].to_numpy()
    order = np.lexsort((product, customer))
    customer, product = customer[order], product[order]
    starts = np.flatnonzero(np.append(True, customer[1:] != customer[:-1])[:len(customer)])
    return customer, product, starts, np.append(starts[1:], len(customer))[:len(starts)]


def slices(weights: np.ndarray, most: int) -> Iterator[slice]:
    """Cut a row of weights into slices of up to ``most`` together, but of one at least."""
    total, done = np.cumsum(weights), 0
    while done < len(total):
        upto = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + most, side="right")))
        yield slice(done, upto)
        done = upto


def spread(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``n`` numbers that count up from each ``first``."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def common_customers(owned: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each two products ``a < b``, how many of these customers have both; a pair may come in several rows."""
    _, product, starts, ends = by_customer(owned)
    products, product = np.unique(product, return_inverse=True)
    later = np.repeat(ends, ends - starts) - np.arange(len(product)) - 1  # a customer's products after this one

    def rows(pairs: np.ndarray, both: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x) for x in (*(products[i] for i in divmod(pairs, len(products))), both)], names=["a", "b", "both"])

    every = np.zeros(len(products) ** 2 if len(products) ** 2 <= SPARSE * min(TERMS, later.sum()) else 0, np.int64)
    for part in slices(later, TERMS):
        pairs = np.repeat(product[part] * len(products), later[part]) + product[spread(np.arange(part.start, part.stop) + 1, later[part])]
        if len(every):
            every += np.bincount(pairs, minlength=len(every))
        else:
            yield rows(*np.unique(pairs, return_counts=True))
    pairs = np.flatnonzero(every)
    yield rows(pairs, every[pairs])


def product_likeness(owned: DataFrame) -> DataFrame:
    """How alike two products' customers are: those who have both, over the geometric mean of those who have either.

    Each pair with a common customer stands in both directions, as ``product_id`` and ``other_id``.
    A task counts the pairs of many customers before it passes them on.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return common_customers(pa.Table.from_batches(batches))

    buyers = owned.groupBy("product_id").agg(F.count("*").cast("double").alias("buyers"))
    rows = owned.select(group_of_customer(customer_groups(owned)), F.col("customer_id").cast("long"), F.col("product_id").cast("long"))
    both = rows.groupBy("group").applyInArrow(counted, "a long, b long, both long").groupBy("a", "b").agg(F.sum("both").alias("both"))
    of_a, of_b = (buyers.select(F.col("product_id").alias(x), F.col("buyers").alias(f"{x}_buyers")) for x in "ab")
    pairs = both.join(of_a, "a").join(of_b, "b").withColumn("likeness", F.col("both") / F.sqrt(F.col("a_buyers") * F.col("b_buyers")))
    directions = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_id")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_id")))
    return pairs.select(F.explode(directions).alias("pair"), "likeness").select("pair.*", "likeness")


def best_of_part(owned: pa.Table, alike: pa.Table, k: int) -> pa.Table:
    """The ``k`` best other products of each customer among those that ``alike`` leads to.

    Where ``mirrored`` is set, the other products lead back to the line's own as well.
    """
    lists = [alike[name].combine_chunks() for name in ("other_id", "likeness")]
    other, likeness = (x.flatten().to_numpy() for x in lists)
    has, back = (np.repeat(alike[name].to_numpy(), lists[0].value_lengths().to_numpy()) for name in ("product_id", "mirrored"))
    has, other, likeness = np.append(has, other[back]), np.append(other, has[back]), np.append(likeness, likeness[back])
    others = np.unique(other)
    other = np.searchsorted(others, other)
    # a product is infinitely unlike itself, so no customer is offered their own
    has, other = np.append(has, others), np.append(other, np.arange(len(others)))
    likeness = np.append(likeness, np.full(len(others), -np.inf))
    order = np.argsort(has, kind="stable")
    has = has[order]  # one after another, so that only one is held twice
    other = other[order]
    likeness = likeness[order]
    customer, product, starts, ends = by_customer(owned)
    first = np.searchsorted(has, product)
    terms = np.searchsorted(has, product, side="right") - first
    order = np.argsort(ends - starts, kind="stable")  # customers with equally many products together
    work = np.add.reduceat(terms, starts)[order] if len(starts) else starts
    starts, sizes = starts[order], (ends - starts)[order]
    known = np.unique(has)
    full = len(known) * len(others) <= SPARSE * len(has)
    if full:
        table = np.zeros((len(known) + 1, len(others)))  # the last line is for products like none of these
        table[np.searchsorted(known, has), other] = likeness
        line = np.where(terms > 0, np.searchsorted(known, product), len(known))
        weights, most = np.full(len(starts), len(others)), SCORES
    else:
        weights, most = np.maximum(work, len(others)), TERMS
    found = []
    for part in slices(weights, most) if len(others) else ():
        start, size = starts[part], sizes[part]
        if full:
            scores = np.zeros((len(start), len(others)))
            for i in range(size[-1]):
                more = np.searchsorted(size, i, side="right")
                scores[more:] += table[line[start[more:] + i]]
        else:
            rows = spread(start, size)
            n = terms[rows]
            term = spread(first[rows], n)
            who = np.repeat(np.repeat(np.arange(len(start)), size), n)
            scores = np.bincount(who * len(others) + other[term], likeness[term], len(start) * len(others)).reshape(-1, len(others))
        steps = np.floor(scores * STEPS + 0.5)
        each = np.arange(len(start))
        for _ in range(min(k, len(others))):
            best = steps.argmax(axis=1)  # the smallest of equal ones
            value = steps[each, best]
            some = value > 0
            if not some.any():
                break
            found.append((customer[start[some]], others[best[some]], value[some].astype(np.int64)))
            steps[each, best] = 0
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table([pa.array(c) for c in columns], names=["customer_id", "product_id", "steps"])


def recommend_products(owned: DataFrame, alike: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products that each customer doesn't have yet and that are most like the customer's own, all likenesses added up.

    Both tables (see :func:`owned_products` and :func:`product_likeness`) are read
    several times, so pass stored ones.  Scores are rounded to six decimals, and equal
    ones rank by the smaller product.  Products are dealt into parts by their
    likenesses and customers by their purchases, so that each task multiplies two small
    matrices and passes on the ``k`` best.
    """
    parts = max(1, ceil(alike.count() / LIKENESSES))
    groups = customer_groups(owned, parts)

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part_of(product: str) -> F.Column:
        return F.pmod(F.xxhash64(product), F.lit(parts)).cast("int")

    rows = owned.select(group_of_customer(groups), every(parts).alias("part"), F.col("customer_id").cast("long"), F.col("product_id").cast("long"))
    # every group of customers takes a copy, so products have few rows, and a pair within one part is sent in one direction only
    mirrored = part_of("product_id") == part_of("other_id")
    lines = alike.where(~mirrored | (F.col("product_id") < F.col("other_id"))).groupBy(
        part_of("other_id").alias("part"), F.col("product_id").cast("long").alias("product_id"), mirrored.alias("mirrored")).agg(
        F.collect_list(F.struct(F.col("other_id").cast("long").alias("other_id"), "likeness")).alias("others"))
    columns = lines.select(every(groups).alias("group"), "part", "product_id", "mirrored", "others.other_id", "others.likeness")
    best = rows.groupBy("group", "part").cogroup(columns.groupBy("group", "part")).applyInArrow(
        lambda own, like: best_of_part(own, like, k), "customer_id long, product_id long, steps long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("steps"), "product_id")))
    return ranked.where(F.col("rank") <= k).select("customer_id", "product_id", "rank", (F.col("steps") / F.lit(float(STEPS))).alias("score"))
