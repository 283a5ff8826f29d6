"""Jobs that judge submitted probabilities by how the scored loans ended.

The outcomes in ``loan_score_labels`` serve for judging only; no job trains on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators.metrics import score_report
from loanrisk.operators.tables import join_submissions
from loanrisk.plans.cleaning_jobs import BLEND_NAMES, blend_rule
from loanrisk.schema import PRIMARY_LABEL
from loanrisk.sources.tables import read_table


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, ended): 1 for a default, 0 for a repaid loan; running loans are left out."""
    ends = read_table(spark, tables_dir, "loan_score_labels").where(F.col(PRIMARY_LABEL).isNotNull())
    return ends.select(F.col("loan_id").alias("id"), F.col(PRIMARY_LABEL).alias("ended"))


def approval_cutoffs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would each submission approve at every cutoff from 1% to 99%, and what would be lost?

    Loans are first totalled by the lowest cutoff that approves them, so only about a hundred
    rows per submission are spread over the cutoffs.
    """
    scores = read_table(spark, tables_dir, "loan_submissions").where("isDefault is not null")
    amounts = read_table(spark, tables_dir, "loan_score").select(
        F.col("loan_id").alias("id"), F.coalesce("total_loan", F.lit(0.0)).alias("amount")
    )
    judged = scores.join(_outcomes(spark, tables_dir), "id").join(amounts, "id")
    # The product is rounded, so the cutoffs next to it are compared as they are applied.
    near = F.floor(F.col("isDefault") * 100)
    lowest = F.coalesce(*[F.when(F.col("isDefault") < (near + k) / F.lit(100.0), near + k) for k in range(3)])
    defaulted = F.col("ended") == 1
    steps = judged.groupBy("submission", lowest.alias("lowest")).agg(
        F.count("*").alias("loans"),
        F.count_if(defaulted).alias("defaults"),
        F.sum("amount").alias("amount"),
        F.sum(F.when(defaulted, F.col("amount")).otherwise(0.0)).alias("lost"),
    )
    approved = F.col("lowest") <= F.col("cutoff_pct")

    def total(column: str) -> F.Column:
        return F.sum(F.when(approved, F.col(column)).otherwise(0))

    return (
        steps.withColumn("cutoff_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .groupBy("submission", "cutoff_pct")
        .agg(
            total("loans").alias("approved"),
            total("defaults").alias("approved_defaults"),
            total("amount").alias("approved_amount"),
            total("lost").alias("lost_amount"),
            F.try_divide(F.sum("defaults") - total("defaults"), F.sum("defaults")).alias("refused_default_share"),
        )
    )


APPROVAL_CUTOFFS_SQL = """
WITH judged AS (
  SELECT s.submission, s.isDefault AS p, e.isDefault AS ended, coalesce(l.total_loan, 0) AS amount
  FROM loan_submissions s JOIN loan_score l ON l.loan_id = s.id JOIN loan_score_labels e ON e.loan_id = s.id
  WHERE s.isDefault IS NOT NULL AND e.isDefault IS NOT NULL)
SELECT submission, CAST(c AS INTEGER) AS cutoff_pct,
  count(*) FILTER (WHERE p < c / 100e0) AS approved,
  count(*) FILTER (WHERE p < c / 100e0 AND ended = 1) AS approved_defaults,
  coalesce(sum(amount) FILTER (WHERE p < c / 100e0), 0e0) AS approved_amount,
  coalesce(sum(amount) FILTER (WHERE p < c / 100e0 AND ended = 1), 0e0) AS lost_amount,
  count(*) FILTER (WHERE p >= c / 100e0 AND ended = 1) / nullif(count(*) FILTER (WHERE ended = 1), 0) AS refused_default_share
FROM judged, range(1, 100) AS cutoffs(c) GROUP BY submission, c
"""


def blend_submissions_scored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the blend of the six submissions beat each of them, over the loans that all of them score?"""
    wide = join_submissions(read_table(spark, tables_dir, "loan_submissions"), BLEND_NAMES)
    judged = wide.withColumn("blend", blend_rule(BLEND_NAMES)).where("blend is not null")
    names = [*BLEND_NAMES, "blend"]
    scores = F.inline(F.array(*[F.struct(F.lit(n).alias("submission"), F.col(n).alias("p")) for n in names]))
    quality = score_report(
        judged.join(_outcomes(spark, tables_dir), "id").select("ended", scores), "ended", "p", ["submission"]
    )
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("submission"))
    return every.join(quality, "submission", "left").select(
        "submission",
        F.coalesce("rows", F.lit(0)).cast("long").alias("loans"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("defaults"),
        "auc",
        "log_loss",
        "accuracy",
    )


BLEND_SUBMISSIONS_SCORED_SQL = """
WITH given AS (
  SELECT id, submission, any_value(isDefault) AS p FROM loan_submissions
  WHERE isDefault IS NOT NULL AND submission IN ('sub_a', 'sub_b', 'sub_c', 'sub_d', 'sub_e', 'sub_f') GROUP BY ALL),
judged AS (
  SELECT g.id, any_value(e.isDefault) AS y, min(p) AS lo, max(p) AS hi, count(*) FILTER (WHERE p < 0.07e0) AS low
  FROM given g JOIN loan_score_labels e ON e.loan_id = g.id WHERE e.isDefault IS NOT NULL
  GROUP BY g.id HAVING count(*) = 6),
scored AS (
  SELECT submission, p, y FROM given JOIN judged USING (id)
  UNION ALL
  SELECT 'blend', CASE WHEN low >= 4 THEN 0e0 WHEN lo < 0.1e0 AND hi < 0.2e0 THEN lo / 2 WHEN lo > 0.8e0 THEN 1e0 ELSE lo END, y
  FROM judged),
ranked AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY submission, p) - 1) / 2e0 AS place,
                  least(greatest(p, 1e-15), 1 - 1e-15) AS q
           FROM scored WINDOW w AS (PARTITION BY submission ORDER BY p)),
quality AS (
  SELECT submission, count(*) AS loans, count(*) FILTER (WHERE y = 1) AS defaults,
    (sum(place) FILTER (WHERE y = 1) - defaults * (defaults + 1) / 2e0) / nullif(defaults * (loans - defaults), 0) AS auc,
    avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS log_loss, avg(((p >= 0.5e0)::INT = y)::INT) AS accuracy
  FROM ranked GROUP BY submission)
SELECT n.submission, coalesce(loans, 0) AS loans, coalesce(defaults, 0) AS defaults, auc, log_loss, accuracy
FROM (SELECT unnest(['blend', 'sub_a', 'sub_b', 'sub_c', 'sub_d', 'sub_e', 'sub_f']) AS submission) n
LEFT JOIN quality USING (submission)
"""
