"""Seeded synthetic tables for load tests, generated on the cluster at any size.

Every value is drawn from ``md5(seed:column:i)`` of the row number ``i``, so
the same parameters give the same rows however the work is partitioned
(unlike ``rand``, whose stream depends on the partition layout).  Value
domains taken from real tables (countries, ids) are numbered with a
distributed dense index and looked up by an equi-join, so no domain is
collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

# The shop's product categories.
CATEGORIES = ["electronics", "books", "clothing", "home goods", "sports"]
# Click actions the producer sends.
ACTIONS = ["view_item", "add_to_cart", "checkout"]
# Words that make up synthetic relative URLs.
URL_WORDS = ["home", "shop", "sale", "deals", "cart", "search", "help", "about", "blog", "news",
             "item", "gift", "account", "orders", "new", "top", "faq", "kids", "garden", "audio"]
# Buckets of the distributed dense index.
INDEX_BUCKETS = 1024


def draw(seed: int, column: str, i: Column) -> Column:
    """A deterministic pseudo-random integer in [0, 2^32) for row ``i``."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), i.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint")


def dense_index(values: DataFrame, value: str = "value", buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Number the distinct rows of ``values`` 0..N-1 by a rule that ignores partitioning.

    Rows are hashed into ``buckets`` buckets and numbered by value inside
    each; bucket offsets come from the bucket sizes (``buckets`` rows).
    Columns: ``idx`` plus those of ``values``.
    """
    b = F.pmod(F.xxhash64(F.col(value)), F.lit(buckets)).alias("_b")
    keyed = values.select("*", b)
    ranked = keyed.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(value)))
    sizes = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_b", (F.sum("_size").over(Window.orderBy("_b")) - F.col("_size")).alias("_off"))
    return (ranked.join(F.broadcast(offsets), "_b")
            .select((F.col("_off") + F.col("_rn") - 1).alias("idx"), *values.columns))


def _domain(values: DataFrame, what: str) -> tuple[DataFrame, int]:
    indexed = dense_index(values)
    n = indexed.count()
    if n == 0:
        raise ValueError(f"no {what} to draw from; nothing generated")
    return indexed, n


def _pick(rows: DataFrame, domain: DataFrame, n: int, seed: int, column: str, out: str) -> DataFrame:
    rows = rows.withColumn(f"_{column}_idx", F.pmod(draw(seed, column, F.col("i")), F.lit(n)))
    return rows.join(domain.select(F.col("idx").alias(f"_{column}_idx"), F.col("value").alias(out)),
                     f"_{column}_idx").drop(f"_{column}_idx")


def _range(spark: SparkSession, n: int) -> DataFrame:
    if n < 1:
        raise ValueError("n must be at least 1")
    return spark.range(1, n + 1).withColumnRenamed("id", "i")


def _money(seed: int, column: str) -> Column:
    """5.00 to 1000.00, uniform over the cents, as a double."""
    return ((F.pmod(draw(seed, column, F.col("i")), F.lit(99_501)) + 500) / 100).cast("double")


def synth_users(spark: SparkSession, raw_users: DataFrame, n: int, seed: int,
                end: dt.datetime = dt.datetime(2026, 3, 1)) -> DataFrame:
    """user_id, signup_date, country: countries drawn evenly from those of ``raw_users``."""
    t = F.trim(F.col("country"))
    countries = (raw_users.where(F.col("country").isNotNull() & (F.char_length(t) > 0)
                                 & (F.char_length(t) <= 255))
                 .groupBy(F.lower(t).alias("k")).agg(F.min(t).alias("value")).select("value"))
    domain, size = _domain(countries, "countries")
    start = dt.datetime(2020, 1, 1)
    span = int((end - start).total_seconds())
    rows = _range(spark, n).select(
        "i", F.concat(F.lit("user"), F.col("i").cast("string")).alias("user_id"),
        F.timestamp_seconds(F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp()))
                            + F.pmod(draw(seed, "signup", F.col("i")), F.lit(span))).alias("signup_date"))
    return _pick(rows, domain, size, seed, "country", "country").select("user_id", "signup_date", "country")


def synth_products(spark: SparkSession, raw_products: DataFrame, n: int, seed: int) -> DataFrame:
    """product_id, category, price: categories drawn evenly from the known ones present."""
    k = F.lower(F.trim(F.col("category")))
    cats = raw_products.where(k.isin(CATEGORIES)).select(k.alias("value")).distinct()
    domain, size = _domain(cats, "categories")
    rows = _range(spark, n).select("i", F.concat(F.lit("prod"), F.col("i").cast("string")).alias("product_id"),
                                   _money(seed, "price").alias("price"))
    return _pick(rows, domain, size, seed, "category", "category").select("product_id", "category", "price")


def synth_orders(spark: SparkSession, raw_users: DataFrame, raw_products: DataFrame, n: int,
                 seed: int) -> DataFrame:
    """order_id, user_id, product_id, quantity, total_amount with ids that always resolve."""
    users, nu = _domain(raw_users.where(F.col("user_id").isNotNull())
                        .select(F.col("user_id").alias("value")).distinct(), "user ids")
    products, np_ = _domain(raw_products.where(F.col("product_id").isNotNull())
                            .select(F.col("product_id").alias("value")).distinct(), "product ids")
    rows = _range(spark, n).select(
        "i", F.concat(F.lit("ord_"), F.col("i").cast("string")).alias("order_id"),
        (F.pmod(draw(seed, "quantity", F.col("i")), F.lit(100)) + 1).cast("int").alias("quantity"),
        _money(seed, "total_amount").alias("total_amount"))
    rows = _pick(rows, users, nu, seed, "user", "user_id")
    rows = _pick(rows, products, np_, seed, "product", "product_id")
    return rows.select("order_id", "user_id", "product_id", "quantity", "total_amount")


def synth_clicks(spark: SparkSession, raw_users: DataFrame, n: int, seed: int, start: dt.datetime,
                 step: dt.timedelta) -> DataFrame:
    """eventid, userid, url, event_timestamp, action; event times start + (i - 1) * step."""
    if step <= dt.timedelta(0):
        raise ValueError("step must be positive")
    users, nu = _domain(raw_users.where(F.col("user_id").isNotNull())
                        .select(F.col("user_id").alias("value")).distinct(), "user ids")
    words = F.array(*[F.lit(w) for w in URL_WORDS])

    def word(k: int) -> Column:
        return F.element_at(words, (F.pmod(draw(seed, f"word{k}", F.col("i")), F.lit(len(URL_WORDS))) + 1)
                            .cast("int"))

    n_words = F.pmod(draw(seed, "words", F.col("i")), F.lit(3)) + 1
    url = F.concat_ws("/", F.slice(F.array(word(1), word(2), word(3)), 1, n_words.cast("int")))
    start_us = int(start.replace(tzinfo=start.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
    step_us = step // dt.timedelta(microseconds=1)
    actions = F.array(*[F.lit(a) for a in ACTIONS])
    rows = _range(spark, n).select(
        "i", F.concat(F.lit("evt"), F.col("i").cast("string")).alias("eventid"), url.alias("url"),
        F.timestamp_micros(F.lit(start_us) + (F.col("i") - 1) * F.lit(step_us)).alias("event_timestamp"),
        F.element_at(actions, (F.pmod(draw(seed, "action", F.col("i")), F.lit(3)) + 1).cast("int")).alias("action"))
    rows = _pick(rows, users, nu, seed, "user", "userid")
    return rows.select("eventid", "userid", "url", "event_timestamp", "action")
