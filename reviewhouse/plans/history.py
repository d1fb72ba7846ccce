"""How the stored tables change over time: change logs, name histories and erasure."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.operators import reviews as rv
from reviewhouse.plans import jobs
from reviewhouse.plans.reviews import REVIEW_FACTS_CTE
from reviewhouse.schemas import FACT_REVIEW_KEY
from reviewhouse.session import cut_lineage, scratch_dir
from reviewhouse.sources.tables import read_reviews
from reviewhouse.sources.warehouse import Warehouse


def dated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review facts with the time of their drop."""
    return rv.fct_reviews(read_reviews(spark, data_dir), extra=("ingest_ts",))


# ------------------------------------------------------------ change log

REVIEW_CHANGE_LOG_SQL = REVIEW_FACTS_CTE.replace("review_date\n    from kept", "review_date, ingest_ts\n    from kept") + """
, states as (
    select reviewer_id, product_id, review_date, ingest_ts, rating, reviewer_name
    from facts
    qualify row_number() over (partition by reviewer_id, product_id, review_date, ingest_ts order by rating desc nulls last, reviewer_name desc nulls last) = 1
), steps as (
    select *, lag(1) over w as seen, lag(rating) over w as old_rating, lag(reviewer_name) over w as old_reviewer_name
    from states window w as (partition by reviewer_id, product_id, review_date order by ingest_ts)
)
select reviewer_id, product_id, review_date, ingest_ts, case when seen is null then 'insert' else 'update' end as change,
       rating, reviewer_name, old_rating, old_reviewer_name
from steps
where seen is null or rating is distinct from old_rating or reviewer_name is distinct from old_reviewer_name
"""


def change_log(facts: DataFrame) -> DataFrame:
    """Every insert and update that drops made to the facts with one row for each review key.

    A drop with several rows of a key sets it to the one with the highest rating,
    then the largest name. Copies are reduced inside every task before keys are
    brought together.
    """
    states = facts.groupBy(*FACT_REVIEW_KEY, "ingest_ts").agg(F.max(F.struct("rating", "reviewer_name")).alias("new"))
    earlier = Window.partitionBy(*FACT_REVIEW_KEY).orderBy("ingest_ts")
    steps = states.withColumn("old", F.lag("new").over(earlier))
    changed = steps.where(F.col("old").isNull() | ~F.col("old.rating").eqNullSafe(F.col("new.rating")) | ~F.col("old.reviewer_name").eqNullSafe(F.col("new.reviewer_name")))
    return changed.select(
        *FACT_REVIEW_KEY,
        "ingest_ts",
        F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        "new.rating",
        "new.reviewer_name",
        F.col("old.rating").alias("old_rating"),
        F.col("old.reviewer_name").alias("old_reviewer_name"),
    )


def caught_up(copy: DataFrame, log: DataFrame) -> DataFrame:
    """An older copy of the facts, with one row for each review key, after the changes in ``log``."""
    state = F.struct("rating", "reviewer_name").alias("state")
    latest = log.groupBy(*FACT_REVIEW_KEY).agg(F.max_by(F.struct("rating", "reviewer_name"), "ingest_ts").alias("state"))
    kept = copy.join(latest, list(FACT_REVIEW_KEY), "left_anti").select(*FACT_REVIEW_KEY, state)
    return kept.unionByName(latest).select(*FACT_REVIEW_KEY, "state.*").select(*rv.FACT_COLUMNS)


def review_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change log of the review facts as a table and return it."""
    warehouse = Warehouse(spark, scratch_dir(spark, "change-log"))
    warehouse.write("review_change_log", change_log(dated_facts(spark, data_dir)))
    return warehouse.table("review_change_log")


# ------------------------------------------------------------ name history


class ReviewerNames:
    """The reviewer dimension with its history, stored under ``path``.

    Only the start of each period is stored, so a new drop adds rows and changes
    none. Its rows are a partition of their own; loading it again replaces them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _starts(self, facts: DataFrame) -> DataFrame:
        """Reviewers of each drop with the name that it gives them."""
        return facts.where("reviewer_id IS NOT NULL").groupBy("reviewer_id", F.col("ingest_ts").alias("valid_from")).agg(F.max("reviewer_name").alias("reviewer_name"))

    def add(self, facts: DataFrame, load: str) -> None:
        """Add drops that are later than all before; ``load`` names them."""
        named = self._starts(facts).withColumn("new", F.lit(True))
        try:
            held = self._stored().where(F.col("load") != load)
        except AnalysisException:  # nothing is stored yet
            held = None
        if held is not None:
            touched = held.join(named.select("reviewer_id").distinct(), "reviewer_id", "left_semi")
            named = named.unionByName(touched.select("reviewer_id", "valid_from", "reviewer_name", F.lit(False).alias("new")))
        earlier = Window.partitionBy("reviewer_id").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
        last = F.last("reviewer_name", ignorenulls=True).over(earlier)
        first = F.count(F.lit(1)).over(earlier) == 0
        steps = named.select("*", last.alias("last"), first.alias("first"))
        begun = steps.where("new AND (first OR (reviewer_name IS NOT NULL AND NOT reviewer_name <=> last))")
        rows = begun.select("reviewer_id", "valid_from", "reviewer_name", F.lit(load).alias("load"))
        jobs.with_dynamic_overwrite(self.spark, lambda: cut_lineage(rows, "names").write.mode("overwrite").partitionBy("load").parquet(self.path))

    def _stored(self) -> DataFrame:
        return self.spark.read.schema("reviewer_id string, valid_from timestamp, reviewer_name string, load string").parquet(self.path)

    def periods(self) -> DataFrame:
        """One row for each reviewer and unbroken period under one name; ``valid_to`` is NULL for the last."""
        by_time = Window.partitionBy("reviewer_id").orderBy("valid_from")
        whole = Window.partitionBy("reviewer_id")
        rows = self._stored().select("*", F.min("valid_from").over(whole).alias("since"), F.count("reviewer_name").over(whole).alias("names"))
        # Drops before the first name belong to its period.
        rows = rows.where("reviewer_name IS NOT NULL OR names = 0")
        begin = F.when(F.row_number().over(by_time) == 1, F.col("since")).otherwise(F.col("valid_from"))
        return rows.select("reviewer_id", begin.alias("valid_from"), F.lead("valid_from").over(by_time).alias("valid_to"), "reviewer_name")


def reviewer_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviewer dimension with its name history, then add the newest drop to it."""
    facts = dated_facts(spark, data_dir)
    newest = facts.agg(F.max("ingest_ts")).first()[0]
    names = ReviewerNames(spark, scratch_dir(spark, "reviewer-names"))
    names.add(facts.where(F.col("ingest_ts") < F.lit(newest)), "history")
    names.add(facts.where(F.col("ingest_ts") == F.lit(newest)), "newest")
    return names.periods()


# ------------------------------------------------------------ erasure


def erase_inactive(warehouse: Warehouse, days: int = 730) -> DataFrame:
    """Erase who wrote the reviews of reviewers without one in the last ``days`` days; ratings and dates stay.

    They leave the reviewer dimension and the rejected reviews first and the facts
    last, because only the facts tell who is inactive: a job that was stopped can
    be run again. Returns the stored facts.
    """
    facts = warehouse.table("fct_reviews")
    latest = facts.agg(F.max("review_date")).first()[0]
    last_seen = facts.where("reviewer_id IS NOT NULL").groupBy("reviewer_id").agg(F.max("review_date").alias("last"))
    inactive = cut_lineage(last_seen.where(F.date_diff(F.lit(latest), "last") > days).select(F.col("reviewer_id").alias("gone")), "inactive")

    def rewrite(name: str, column: str) -> None:
        table = warehouse.table(name)
        # A table cannot be replaced while it is read.
        warehouse.write(name, cut_lineage(table.join(inactive, F.col(column) == F.col("gone"), "left_anti"), name))

    rewrite("dim_reviewers", "reviewer_id")
    rewrite(jobs.REJECTS_TABLE, "reviewerID")
    marked = facts.join(inactive, F.col("reviewer_id") == F.col("gone"), "left")
    erased = {c: F.when(F.col("gone").isNull(), F.col(c)) for c in ("reviewer_id", "reviewer_name")}
    warehouse.write("fct_reviews", cut_lineage(marked.withColumns(erased).drop("gone"), "fct_reviews"))
    return warehouse.table("fct_reviews")


def erase_inactive_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the review job, then erase inactive reviewers from all of its tables."""
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    jobs.run_review_job(read_reviews(spark, data_dir), warehouse)
    return erase_inactive(warehouse)
