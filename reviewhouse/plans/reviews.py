"""Review-side queries: the fact table, its dimensions, validations and analyses.

Each function takes a session and the folder holding the input tables and
returns a DataFrame. Most are a projection plus one aggregation; aggregations
are partial, so the hot product (about a tenth of all reviews) and the hot
reviewer are combined inside every task before the shuffle.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
``reviews`` table; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse import functions as fn
from reviewhouse.functions import (
    DATE_IMPOSSIBLE,
    DATE_INCOMPLETE,
    DATE_OK,
    helpful_votes,
    review_date_status,
    total_votes,
    utc_date_of_seconds,
    utc_month_start_of_timestamp,
)
from reviewhouse.operators import cleaning, keys, reports
from reviewhouse.operators import reviews as rv
from reviewhouse.schemas import FACT_REVIEW_KEY
from reviewhouse.sources.tables import read_reviews

# Review facts in DuckDB SQL: the cleaning rules of ``fct_reviews`` over the
# raw ``reviews`` table, with each row's date status kept in ``classified``.
REVIEW_FACTS_CTE = r"""
with _tok as (
    select *, string_split(reviewTime, ' ') as _t from reviews
), _parts as (
    select *,
        case when _t[1] = '' then '06' else _t[1] end as _m,
        replace(_t[2], ',', '') as _d,
        _t[3] as _y,
        coalesce(reviewTime is not null and len(_t) >= 3, false) as _complete
    from _tok
), _dated as (
    select *,
        case when _complete
                  and regexp_full_match(_y, '[0-9]{4}')
                  and regexp_full_match(_m, '[0-9]{1,2}')
                  and regexp_full_match(_d, '[0-9]{1,2}')
             then cast(try_strptime(_y || '-' || _m || '-' || _d, '%Y-%m-%d') as date)
        end as review_date,
        case when overall is null or isnan(overall) then null
             else cast(trunc(overall) as integer) end as rating
    from _parts
), classified as (
    select *,
        case when not _complete then 'incomplete'
             when review_date is null then 'impossible'
             else 'ok' end as status
    from _dated
), kept as (
    select * from classified where status = 'ok'
), facts as (
    select asin as product_id, rating, reviewerID as reviewer_id,
           trim(reviewerName, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) as reviewer_name,
           review_date
    from kept
)
"""

FCT_REVIEWS_SQL = REVIEW_FACTS_CTE + "select * from facts"

RATING_DISTRIBUTION_SQL = REVIEW_FACTS_CTE + """
select rating, count(*)::bigint as review_count from facts
group by rating order by review_count desc, rating asc nulls first
"""

DIM_REVIEWERS_SQL = REVIEW_FACTS_CTE + "select distinct reviewer_id, reviewer_name from facts"

PREVIEW_REVIEWS_SQL = REVIEW_FACTS_CTE + """
select * from facts
order by product_id asc nulls first, rating asc nulls first, reviewer_id asc nulls first,
         reviewer_name asc nulls first, review_date asc nulls first
limit 20
"""

REVIEWS_WITH_TEXT_SQL = REVIEW_FACTS_CTE + """
select asin, rating as overall, reviewText, reviewerID, reviewerName, summary, unixReviewTime,
       review_date as reviewTime
from kept
"""

REVIEW_DATE_REJECTS_SQL = REVIEW_FACTS_CTE + """
select asin, helpful, overall, reviewText, reviewTime, reviewerID, reviewerName, summary,
       unixReviewTime, ingest_ts
from classified where status = 'impossible'
"""

DROP_INCOMPLETE_DATES_SQL = REVIEW_FACTS_CTE + """
select asin, helpful, overall, reviewText, reviewTime, reviewerID, reviewerName, summary,
       unixReviewTime, ingest_ts
from classified where status <> 'incomplete'
"""

PARSE_REVIEW_DATE_SQL = REVIEW_FACTS_CTE + """
select reviewTime, case when status = 'ok' then review_date end as review_date, status from classified
"""

IMPUTE_MISSING_MONTH_SQL = REVIEW_FACTS_CTE + """
select reviewTime, review_date from classified where _complete and _t[1] = ''
"""

RATING_TO_INT_SQL = REVIEW_FACTS_CTE + "select overall, rating from classified"

INGEST_DROP_SUMMARY_SQL = REVIEW_FACTS_CTE + """
select ingest_ts,
       count(*)::bigint as input_rows,
       count(*) filter (where status = 'ok')::bigint as kept,
       count(*) filter (where status = 'impossible')::bigint as rejected,
       count(*) filter (where status = 'incomplete')::bigint as incomplete,
       count(*) filter (where status = 'ok' and rating is null)::bigint as null_ratings
from classified group by ingest_ts
"""

REVIEWER_ACTIVITY_SQL = REVIEW_FACTS_CTE + """
select reviewer_id, count(*)::bigint as review_count, count(distinct product_id)::bigint as products,
       min(review_date) as first_date, max(review_date) as last_date, avg(rating)::double as avg_rating
from facts group by reviewer_id
"""

PRODUCT_REVIEW_STATS_SQL = REVIEW_FACTS_CTE + """
select asin, count(*)::bigint as review_count, avg(rating)::double as avg_rating,
       sum(coalesce(helpful[1], 0))::bigint as helpful_votes,
       sum(coalesce(helpful[2], 0))::bigint as total_votes,
       min(review_date) as first_date, max(review_date) as last_date
from kept group by asin
"""

MONTHLY_REVIEW_VOLUME_SQL = REVIEW_FACTS_CTE + """
select date_trunc('month', review_date)::date as month_start, count(*)::bigint as review_count,
       count(distinct reviewer_id)::bigint as reviewers, avg(rating)::double as avg_rating
from facts group by 1
"""

RATING_BY_YEAR_SQL = REVIEW_FACTS_CTE + """
select year(review_date)::integer as year, rating, count(*)::bigint as review_count,
       count(*)::double / sum(count(*)) over (partition by year(review_date)) as share
from facts group by year(review_date), rating
"""

TOP_REVIEWED_PRODUCTS_SQL = REVIEW_FACTS_CTE + """
select product_id, count(*)::bigint as review_count, avg(rating)::double as avg_rating
from facts group by product_id order by review_count desc, product_id asc limit 10
"""

HELPFUL_VOTE_RATIO_SQL = """
select reviewerID, sum(coalesce(helpful[1], 0))::bigint as helpful_votes,
       sum(coalesce(helpful[2], 0))::bigint as total_votes,
       sum(coalesce(helpful[1], 0))::double / sum(coalesce(helpful[2], 0)) as ratio
from reviews group by reviewerID having sum(coalesce(helpful[2], 0)) >= 20
"""

REVIEWER_NAME_CONFLICTS_SQL = REVIEW_FACTS_CTE + """, dim as (select distinct reviewer_id, reviewer_name from facts)
select reviewer_id, count(distinct reviewer_name)::bigint as names, bool_or(reviewer_name is null) as has_null
from dim group by reviewer_id having count(*) >= 2
"""

REVIEW_KEY_DUPLICATES_SQL = REVIEW_FACTS_CTE + """
select reviewer_id, product_id, review_date, count(*)::bigint as row_count,
       count(distinct rating)::bigint as ratings,
       count(distinct (rating, reviewer_name)) = 1 as identical
from facts group by reviewer_id, product_id, review_date having count(*) >= 2
"""

LATEST_REVIEW_PER_KEY_SQL = REVIEW_FACTS_CTE + """, ranked as (
    select asin as product_id, rating, reviewerID as reviewer_id,
           trim(reviewerName, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) as reviewer_name,
           review_date, ingest_ts
    from kept
)
select product_id, rating, reviewer_id, reviewer_name, review_date, ingest_ts from (
    select *, row_number() over (
        partition by reviewer_id, product_id, review_date
        order by ingest_ts desc, rating desc nulls last, reviewer_name desc nulls last) as rn
    from ranked) where rn = 1
"""

REVIEW_BURST_REVIEWERS_SQL = REVIEW_FACTS_CTE + """
select reviewer_id, review_date, count(*)::bigint as review_count, count(distinct product_id)::bigint as products
from facts group by reviewer_id, review_date having count(*) >= 5
"""

LATE_REVIEW_SHARE_SQL = REVIEW_FACTS_CTE + """, flagged as (
    select date_trunc('month', timezone('UTC', ingest_ts))::date as month_start,
           epoch(ingest_ts) - epoch(review_date::timestamp) > 30 * 86400 as late
    from kept
)
select month_start, count(*)::bigint as review_count, count(*) filter (where late)::bigint as late_count,
       (count(*) filter (where late))::double / count(*) as late_share
from flagged group by month_start
"""

UNIX_TIME_MISMATCH_SQL = REVIEW_FACTS_CTE + """, dated as (
    select asin, reviewerID, review_date,
           cast(to_timestamp(unixReviewTime) at time zone 'UTC' as date) as unix_date
    from kept where unixReviewTime is not null
)
select asin, reviewerID, review_date, unix_date, (unix_date - review_date)::integer as days_off
from dated where unix_date <> review_date
"""

DISTINCT_ROWS_SQL = "select distinct * from reviews"

STRIP_NUL_BYTES_SQL = """
select asin, helpful, overall, replace(reviewText, chr(0), '') as reviewText, reviewTime, reviewerID,
       reviewerName, replace(summary, chr(0), '') as summary, unixReviewTime, ingest_ts
from reviews
"""


def facts(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return rv.fct_reviews(read_reviews(spark, data_dir), extra=extra)


def fct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews cleaned into the five-column review fact table."""
    return facts(spark, data_dir)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per rating value, most frequent first."""
    return reports.rating_distribution(facts(spark, data_dir))


def dim_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (reviewer id, trimmed name) pairs of the facts; an id may have several."""
    return facts(spark, data_dir).select("reviewer_id", "reviewer_name").distinct()


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty facts in a fixed order (a per-task top-k, not a global sort)."""
    order = [F.asc_nulls_first(c) for c in rv.FACT_COLUMNS]
    return facts(spark, data_dir).orderBy(*order).limit(20)


def reviews_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.reviews_with_text(read_reviews(spark, data_dir))


def strip_nul_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.strip_nul_bytes(read_reviews(spark, data_dir), ("reviewText", "summary"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.distinct_rows(read_reviews(spark, data_dir))


def drop_incomplete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.drop_incomplete_dates(read_reviews(spark, data_dir))


def rating_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.rating_as_int(read_reviews(spark, data_dir))


def helpful_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.helpful_as_text(read_reviews(spark, data_dir))


def parse_review_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.parse_review_dates(read_reviews(spark, data_dir))


def impute_missing_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.impute_missing_month(read_reviews(spark, data_dir))


def review_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.review_date_rejects(read_reviews(spark, data_dir))


def ingest_drop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival drop: input rows, kept, rejected, incomplete and NULL-rated kept rows."""
    status = review_date_status("reviewTime")
    rows = read_reviews(spark, data_dir).select(
        "ingest_ts", status.alias("status"), fn.rating_to_int("overall").alias("rating")
    )
    s = F.col("status")
    return rows.groupBy("ingest_ts").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(s == DATE_OK).alias("kept"),
        F.count_if(s == DATE_IMPOSSIBLE).alias("rejected"),
        F.count_if(s == DATE_INCOMPLETE).alias("incomplete"),
        F.count_if((s == DATE_OK) & F.col("rating").isNull()).alias("null_ratings"),
    )


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        facts(spark, data_dir)
        .groupBy("reviewer_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count_distinct("product_id").alias("products"),
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def product_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = rv.kept_reviews(read_reviews(spark, data_dir))
    return kept.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("rating").alias("avg_rating"),
        F.sum(helpful_votes("helpful")).cast("long").alias("helpful_votes"),
        F.sum(total_votes("helpful")).cast("long").alias("total_votes"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )


def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        facts(spark, data_dir)
        .groupBy(F.trunc("review_date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count_distinct("reviewer_id").alias("reviewers"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating distribution per review year with each rating's share of the year.

    The share's window runs over the aggregated (year, rating) rows only.
    """
    counts = (
        facts(spark, data_dir)
        .groupBy(F.year("review_date").alias("year"), "rating")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    per_year = Window.partitionBy("year")
    return counts.withColumn("share", F.col("review_count") / F.sum("review_count").over(per_year))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first review, the share of its reviewers active in each later month."""
    # A reviewer's distinct months are bounded by the calendar, however many reviews they wrote.
    reviewers = (
        facts(spark, data_dir)
        .where(F.col("reviewer_id").isNotNull())
        .groupBy("reviewer_id")
        .agg(F.collect_set(F.trunc("review_date", "month")).alias("months"))
    )
    active = (
        reviewers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("reviewers"))
    )
    # Every reviewer of a cohort is active in its first month.
    size = F.max("reviewers").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("reviewers") / F.col("cohort_size"))


def top_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        facts(spark, data_dir)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating"))
        .orderBy(F.desc("review_count"), F.asc("product_id"))
        .limit(10)
    )


def helpful_vote_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer with at least 20 votes received: helpful share of the votes."""
    return (
        read_reviews(spark, data_dir)
        .groupBy("reviewerID")
        .agg(
            F.sum(helpful_votes("helpful")).cast("long").alias("helpful_votes"),
            F.sum(total_votes("helpful")).cast("long").alias("total_votes"),
        )
        .where(F.col("total_votes") >= 20)
        .withColumn("ratio", F.col("helpful_votes") / F.col("total_votes"))
    )


def reviewer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        dim_reviewers(spark, data_dir)
        .groupBy("reviewer_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct("reviewer_name").alias("names"),
            F.max(F.col("reviewer_name").isNull()).alias("has_null"),
        )
        .where(F.col("_rows") >= 2)
        .drop("_rows")
    )


def review_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.key_duplicates(facts(spark, data_dir), FACT_REVIEW_KEY)


def latest_review_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact per (reviewer, product, date): the latest arrival, then the higher
    rating, then the larger name."""
    rows = facts(spark, data_dir, extra=("ingest_ts",))
    return keys.latest_per_key(rows, FACT_REVIEW_KEY, ("ingest_ts", "rating", "reviewer_name"))


def review_burst_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        facts(spark, data_dir)
        .groupBy("reviewer_id", "review_date")
        .agg(F.count(F.lit(1)).alias("review_count"), F.count_distinct("product_id").alias("products"))
        .where(F.col("review_count") >= 5)
    )


def late_review_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival month: kept reviews and those arriving over 30 days after their date."""
    rows = facts(spark, data_dir, extra=("ingest_ts",))
    day = 86_400_000_000  # microseconds
    late = F.unix_micros("ingest_ts") - F.unix_date("review_date").cast("long") * day > 30 * day
    return (
        rows.select(utc_month_start_of_timestamp("ingest_ts").alias("month_start"), late.alias("late"))
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("review_count"), F.count_if("late").alias("late_count"))
        .withColumn("late_share", F.col("late_count") / F.col("review_count"))
    )


def unix_time_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept reviews whose Unix time names another UTC day than the repaired date."""
    kept = rv.kept_reviews(read_reviews(spark, data_dir)).where(F.col("unixReviewTime").isNotNull())
    return (
        kept.select(
            "asin", "reviewerID", "review_date", utc_date_of_seconds("unixReviewTime").alias("unix_date")
        )
        .where(F.col("unix_date") != F.col("review_date"))
        .withColumn("days_off", F.datediff("unix_date", "review_date"))
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per review year (1% standard error)."""
    return (
        facts(spark, data_dir)
        .groupBy(F.year("review_date").alias("year"))
        .agg(F.approx_count_distinct("reviewer_id", rsd=0.01).alias("reviewers"))
    )


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of text length (code points) per rating."""
    rows = reviews_with_text(spark, data_dir).where(F.col("reviewText").isNotNull())
    q = F.percentile_approx(F.length("reviewText"), [0.5, 0.9], 10_000)
    return (
        rows.groupBy(F.col("overall").alias("rating"))
        .agg(q.alias("_q"))
        .select("rating", F.col("_q")[0].alias("median_len"), F.col("_q")[1].alias("p90_len"))
    )


def approx_heavy_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all facts, with their counts.

    Counts per product are a partial aggregate (the hot product collapses in
    every task); the total is one scalar. The reported counts are exact, which
    is within any approximation bound.
    """
    per_product = facts(spark, data_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"))
    total = per_product.agg(F.sum("review_count").alias("n")).first()["n"] or 0
    return per_product.where(F.col("review_count") >= F.lit(share * total))


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct review texts (20 words or more) whose word 3-shingle
    Jaccard index is at least 0.8, found by MinHash banding."""
    from reviewhouse.operators.similarity import near_duplicate_pairs

    texts = read_reviews(spark, data_dir).select(F.col("reviewText").alias("text"))
    return near_duplicate_pairs(texts)


def review_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with impossible dates, counted by what is wrong with the date."""
    return (
        rv.review_date_rejects(read_reviews(spark, data_dir))
        .groupBy(fn.date_defect("reviewTime").alias("reason"))
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


RATING_BEFORE_REVIEW_SQL = REVIEW_FACTS_CTE + """
select f.product_id, f.reviewer_id, f.review_date, f.rating,
       (select count(*) from facts e where e.product_id = f.product_id and e.review_date < f.review_date) as earlier_reviews,
       (select avg(e.rating) from facts e where e.product_id = f.product_id and e.review_date < f.review_date) as avg_before
from facts f
"""


def with_rating_before(facts: DataFrame) -> DataFrame:
    """Add ``earlier_reviews`` and ``avg_before``: reviews of the same product up to the day before, and their mean rating.

    Facts are first summed by product and day. So even the most reviewed product is
    a row for each day where its running totals are made, and its facts meet these
    by day.
    """
    days = facts.groupBy("product_id", "review_date").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"), F.count("rating").alias("_rated"))
    before = Window.partitionBy("product_id").orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    so_far = days.select(
        "product_id",
        "review_date",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("earlier_reviews"),
        (F.sum("_sum").over(before) / F.nullif(F.sum("_rated").over(before), F.lit(0))).alias("avg_before"),
    )
    return facts.join(so_far, ["product_id", "review_date"])


def rating_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each reviewer could already see: the product's review count and mean rating up to the day before."""
    return with_rating_before(fct_reviews(spark, data_dir)).select("product_id", "reviewer_id", "review_date", "rating", "earlier_reviews", "avg_before")
