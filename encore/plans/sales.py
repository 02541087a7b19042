"""Sales reports over the lines the warehouse fact keeps.

A sales line is a distinct invoice line whose invoice exists and falls in
the calendar, whose shopper exists and is served by a known employee, and
whose track is in the product dimension: exactly the rows of the fact.
The reports need natural attributes, not surrogate keys, so
:func:`sales_lines` resolves the same joins on natural ids and skips the
key numbering.  Invoice-level filters run at invoice grain before the one
line-grain join, and the product lookup (a bounded catalogue) is broadcast
after a size check, so the hit track on a tenth of all lines never skews a
shuffle.  A line's amount is ``unit_price * quantity`` in exact decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import fill_missing, normalized_key
from ..operators.joins import join_checked
from ..session import cut_lineage
from ..sources.tables import SourceTables
from .calendar import CALENDAR_END, CALENDAR_START, calendar_of_sales

REVENUE = "decimal(20,2)"


def catalogue(src: SourceTables) -> DataFrame:
    """Tracks with album, artist, media type and genre (inner joins, no keys)."""
    return (src["track"].select("track_id", F.col("name").alias("track_name"), "album_id",
                                "media_type_id", "genre_id")
            .join(src["album"].select("album_id", "artist_id"), "album_id", "inner")
            .join(src["artist"].select("artist_id", F.col("name").alias("artist_name")),
                  "artist_id", "inner")
            .join(src["media_type"].select("media_type_id", F.col("name").alias("media_type_name")),
                  "media_type_id", "inner")
            .join(src["genre"].select("genre_id", F.col("name").alias("genre_name")), "genre_id", "inner")
            .select("track_id", "track_name", "artist_id", "artist_name", "media_type_name",
                    "genre_name"))


def sales_lines(src: SourceTables, start: dt.date = CALENDAR_START,
                end: dt.date = CALENDAR_END) -> DataFrame:
    """The fact's rows with natural attributes.

    Columns: invoice_line_id, invoice_id, customer_id, employee_id, day,
    quantity, unit_price, amount, country (billing country, N/A when missing,
    trimmed and upper-cased), track_id, track_name, artist_id, artist_name,
    media_type_name, genre_name.
    """
    day = F.to_date("invoice_date")
    # A range on the raw timestamp, so that Parquet row groups outside it are skipped.
    first = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    after = F.lit(f"{(end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    invoices = (src.invoices("customer_id", "invoice_date", "billing_country")
                .where((F.col("invoice_date") >= first) & (F.col("invoice_date") < after))
                .select("invoice_id", "customer_id", day.alias("day"),
                        normalized_key(fill_missing(F.col("billing_country"))).alias("country")))
    served = (src["shopper"].select("customer_id", F.col("support_rep_id").alias("employee_id"))
              .join(src["employee"].select("employee_id"), "employee_id", "left_semi"))
    inv = invoices.join(served, "customer_id", "inner")
    lines = src.lines("invoice_id", "track_id", "unit_price", "quantity")
    joined = lines.join(inv, "invoice_id", "inner")
    with_product = join_checked(joined, catalogue(src), "track_id", "inner")
    return with_product.withColumn("amount", F.col("unit_price") * F.col("quantity"))


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_lines(SourceTables(spark, source_dir))


def revenue_sum() -> F.Column:
    return F.sum("amount").cast(REVENUE).alias("revenue")


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Revenue with subtotals by (country, genre, year), (country, year), (year) and overall."""
    rolled = sales.withColumn("year", F.year("day")).rollup("year", "country", "genre_name").agg(
        F.count(F.lit(1)).alias("lines"), revenue_sum(), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "country_genre_year").when(F.col("_g") == 1, "country_year")
             .when(F.col("_g") == 3, "year").otherwise("total"))
    return rolled.select(level.alias("level"), "country", "genre_name",
                         F.col("year").cast("int"), F.col("lines").cast("bigint"), "revenue")


def revenue_cube_country_genre_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue with subtotals: country-genre-year, country-year, year and total."""
    return revenue_cube(_lines(spark, source_dir))


def rolling_revenue(sales: DataFrame, days: int = 30) -> DataFrame:
    """Daily revenue and the trailing ``days``-day sum over every day of the sales period.

    Each day's revenue is added to the ``days`` days it counts for and summed
    per target day: a parallel aggregate instead of an ordered window, and
    the per-day table is bounded by the calendar, not by the data.
    """
    spark = sales.sparkSession
    daily = sales.groupBy("day").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE).alias("rev"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], f"day date, daily_revenue {REVENUE}, trailing_{days}_day_revenue {REVENUE}")
    n = (bounds["hi"] - bounds["lo"]).days + 1
    all_days = spark.range(n).select(
        F.date_add(F.lit(bounds["lo"].isoformat()).cast("date"), F.col("id").cast("int")).alias("day"))
    spread = daily.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "day", "rev") \
        .select(F.date_add("day", F.col("k")).alias("day"), "rev") \
        .groupBy("day").agg(F.sum("rev").alias("trail"))
    return (all_days.join(daily, "day", "left").join(spread, "day", "left")
            .select("day", F.coalesce("rev", F.lit(0)).cast(REVENUE).alias("daily_revenue"),
                    F.coalesce("trail", F.lit(0)).cast(REVENUE).alias(f"trailing_{days}_day_revenue")))


def rolling_30_day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and trailing 30-day revenue over the whole sales period."""
    return rolling_revenue(_lines(spark, source_dir), 30)


def new_customers_by_month(sales: DataFrame) -> DataFrame:
    active = sales.select("customer_id", F.year("day").alias("year"), F.month("day").alias("month")) \
        .distinct()
    first = active.groupBy("customer_id").agg(F.min(F.struct("year", "month")).alias("f")) \
        .groupBy(F.col("f.year").alias("year"), F.col("f.month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("new_customers"))
    per_month = active.groupBy("year", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    return (per_month.join(first, ["year", "month"], "left")
            .select(F.col("year").cast("int"), F.col("month").cast("int"),
                    F.col("active_customers").cast("bigint"),
                    F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers")))


def monthly_new_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active and first-time buying customers per calendar month."""
    return new_customers_by_month(_lines(spark, source_dir))


def _share(part: F.Column, whole: F.Column) -> F.Column:
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def genre_share(sales: DataFrame) -> DataFrame:
    pairs = sales.groupBy("country", "genre_name").agg(revenue_sum())
    country_total = F.sum("revenue").over(Window.partitionBy("country"))
    return pairs.select("country", "genre_name", "revenue",
                        _share(F.col("revenue"), country_total).alias("share"))


def genre_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each genre's share of revenue within each billing country."""
    return genre_share(_lines(spark, source_dir))


def lifetime_value(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        F.count_distinct("invoice_id").cast("bigint").alias("invoices"),
        F.sum("quantity").cast("bigint").alias("units"),
        revenue_sum(),
        F.min("day").alias("first_date"), F.max("day").alias("last_date"),
    ).withColumn("active_days", F.datediff("last_date", "first_date"))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer with sales: invoices, units, revenue, first and last purchase, span."""
    return lifetime_value(_lines(spark, source_dir))


def purchase_gaps(invoices: DataFrame) -> DataFrame:
    """Days between consecutive invoices per customer.

    The mean of consecutive gaps telescopes to (last - first) / (n - 1), so
    it needs only an aggregate.  The largest gap lies between consecutive
    distinct days, so the ordered window runs over distinct (customer, day)
    pairs: per customer at most one row per calendar day of the data's
    date range, however many invoices a hot customer has.
    """
    days = invoices.select("customer_id", F.to_date("invoice_date").alias("day"))
    stats = days.groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoices"),
                                            F.min("day").alias("lo"), F.max("day").alias("hi"))
    distinct_days = days.distinct()
    w = Window.partitionBy("customer_id").orderBy("day")
    widest = (distinct_days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
              .groupBy("customer_id").agg(F.max("gap").alias("widest")))
    many = F.col("invoices") >= 2
    return (stats.join(widest, "customer_id", "left")
            .select("customer_id", F.col("invoices").cast("bigint"),
                    F.when(many, F.datediff("hi", "lo") / (F.col("invoices") - 1)).cast("double")
                    .alias("mean_gap_days"),
                    F.when(many, F.coalesce("widest", F.lit(0))).cast("int").alias("max_gap_days")))


def customer_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between consecutive invoices of each customer, summarized per customer."""
    return purchase_gaps(SourceTables(spark, source_dir).invoices("customer_id", "invoice_date"))


def monthly_by_country(sales: DataFrame) -> DataFrame:
    return sales.groupBy("country", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count_distinct("invoice_id").cast("bigint").alias("invoices"),
        F.sum("quantity").cast("bigint").alias("units"), revenue_sum()
    ).select("country", F.col("year").cast("int"), F.col("month").cast("int"), "invoices",
             "units", "revenue")


def monthly_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and invoices per billing country and calendar month."""
    return monthly_by_country(_lines(spark, source_dir))


def genre_year(sales: DataFrame) -> DataFrame:
    return sales.groupBy("genre_name", F.year("day").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"), revenue_sum())


def revenue_by_genre_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and lines per genre and invoice year."""
    return genre_year(_lines(spark, source_dir))


def top_tracks(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling tracks by revenue within each genre.

    Tracks are aggregated first; the ranking window then holds one row per
    track of a genre, bounded by the catalogue.
    """
    per_track = sales.groupBy("genre_name", "track_id", "track_name").agg(
        F.sum("quantity").cast("bigint").alias("units"), revenue_sum())
    w = Window.partitionBy("genre_name").orderBy(F.col("revenue").desc_nulls_last(), "track_id")
    return (per_track.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("genre_name", "rank", "track_id", "track_name", "units", "revenue"))


def top_tracks_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling tracks by revenue within each genre."""
    return top_tracks(_lines(spark, source_dir), 5)


def media_type_share(sales: DataFrame) -> DataFrame:
    per_type = sales.groupBy("media_type_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"), revenue_sum())
    total = per_type.agg(F.sum("revenue").alias("t")).first()["t"]
    whole = F.lit(total).cast(REVENUE) if total is not None else F.lit(None).cast(REVENUE)
    return per_type.withColumn("share", _share(F.col("revenue"), whole))


def revenue_by_media_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and its share per media type."""
    return media_type_share(_lines(spark, source_dir))


def top_artists(sales: DataFrame, n: int = 10) -> DataFrame:
    per_artist = sales.groupBy("artist_id", "artist_name").agg(
        F.count_distinct("track_id").cast("bigint").alias("tracks_sold"), revenue_sum())
    order = [F.col("revenue").desc_nulls_last(), F.col("artist_id")]
    top = per_artist.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "artist_id", "artist_name", "tracks_sold", "revenue")


def top_artists_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten artists with the highest revenue."""
    return top_artists(_lines(spark, source_dir), 10)


def weekday_profile(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.dayofweek("day").alias("day_of_week"),
                         F.date_format("day", "EEEE").alias("day_name")).agg(
        F.count_distinct("invoice_id").cast("bigint").alias("invoices"),
        F.sum("quantity").cast("bigint").alias("units"), revenue_sum()
    ).select(F.col("day_of_week").cast("int"), "day_name", "invoices", "units", "revenue")


def weekday_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and invoices by day of the week (1 = Sunday)."""
    return weekday_profile(_lines(spark, source_dir))


def quarterly_growth(sales: DataFrame) -> DataFrame:
    per_q = sales.groupBy(F.year("day").cast("int").alias("year"),
                          F.quarter("day").cast("int").alias("quarter")).agg(revenue_sum()) \
        .withColumn("_q", F.col("year") * 4 + F.col("quarter") - 1)
    prev = per_q.select((F.col("_q") + 1).alias("_q"), F.col("revenue").alias("prev_revenue"))
    return (per_q.join(prev, "_q", "left")
            .select("year", "quarter", "revenue", "prev_revenue",
                    F.when(F.col("prev_revenue") != 0,
                           F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
                    .alias("growth")))


def quarterly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar quarter with the change against the quarter before."""
    return quarterly_growth(_lines(spark, source_dir))


def dashboard_visuals() -> dict:
    """Visuals of the sales dashboard and the attribute each one slices by."""
    return {
        "total": None,
        "year": F.year("day").cast("string"),
        "country": F.col("country"),
        "genre": F.col("genre_name"),
        "media_type": F.col("media_type_name"),
        "sales_rep": F.col("employee_id").cast("string"),
    }


def dashboard_measures(sales: DataFrame) -> DataFrame:
    """The dashboard's measures per visual and member, in one pass.

    Lines are first added up per invoice and product attribute, then each of
    these rows is tagged with its member in every visual (an ``explode`` of six
    tags) and added up per member and invoice, so that few rows remain where
    invoices and customers are counted.  Revenue sums extended amounts, never the
    invoice total repeated on each line.
    """
    def add_up(rows: DataFrame, by: list, lines: Column) -> DataFrame:
        return rows.groupBy("invoice_id", "customer_id", *by).agg(
            F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"), F.sum(lines).alias("lines"))

    tags = F.array(*[F.struct(F.lit(v).alias("visual"), (c if c is not None else F.lit("all")).alias("member"))
                     for v, c in dashboard_visuals().items()])
    by_product = add_up(sales, ["day", "country", "employee_id", "genre_name", "media_type_name"], F.lit(1))
    tagged = by_product.select("invoice_id", "customer_id", "amount", "quantity", "lines", F.inline(tags))
    return add_up(tagged, ["visual", "member"], F.col("lines")).groupBy("visual", "member").agg(
        revenue_sum(), F.sum("quantity").cast("bigint").alias("units"), F.sum("lines").cast("bigint").alias("lines"),
        F.count_distinct("invoice_id").cast("bigint").alias("invoices"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"))


def dashboard_report_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units, lines, invoices and customers per dashboard visual and member."""
    return dashboard_measures(_lines(spark, source_dir))


def sales_by_calendar_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Working-day and weekend sales of each month, days without sales included.

    Lines are summed per day and invoice first, so the calendar meets one row
    per day.
    """
    by_invoice = _lines(spark, source_dir).groupBy("day", "invoice_id").agg(
        F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
    by_day = by_invoice.groupBy(F.col("day").alias("full_date")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    days = calendar_of_sales(spark, source_dir).select("full_date", "year", "month", "is_weekday", "month_year")
    none = F.lit(0)
    revenue = F.coalesce(F.sum("revenue"), none).cast(REVENUE)
    return days.join(by_day, "full_date", "left").groupBy("year", "month", "is_weekday", "month_year").agg(
        F.count(F.lit(1)).alias("calendar_days"), F.count("invoices").alias("sales_days"),
        F.coalesce(F.sum("invoices"), none).cast("bigint").alias("invoices"),
        F.coalesce(F.sum("units"), none).cast("bigint").alias("units"), revenue.alias("revenue"),
        (revenue.cast("double") / F.count(F.lit(1))).alias("revenue_per_day"))


def artists_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of artists on one invoice, and how much more often than by chance.

    An invoice pairs only its own few artists.  ``lift`` compares the invoices
    with both to what independent purchases would give.
    """
    held = cut_lineage(_lines(spark, source_dir).select("invoice_id", "artist_id").distinct())
    total = held.select("invoice_id").distinct().count()
    each = held.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
    both = (held.withColumnRenamed("artist_id", "artist_a").join(held.withColumnRenamed("artist_id", "artist_b"), "invoice_id")
            .where("artist_a < artist_b").groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("invoices_both")))
    return (both.join(each.select(F.col("artist_id").alias("artist_a"), F.col("n").alias("invoices_a")), "artist_a")
            .join(each.select(F.col("artist_id").alias("artist_b"), F.col("n").alias("invoices_b")), "artist_b")
            .select("artist_a", "artist_b", "invoices_both", "invoices_a", "invoices_b",
                    (F.col("invoices_both").cast("double") * total / F.col("invoices_a") / F.col("invoices_b")).alias("lift")))
