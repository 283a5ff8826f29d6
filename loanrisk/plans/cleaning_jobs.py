"""Jobs that clean, encode and reshape the loan tables.

Each job takes ``(spark, tables_dir)``, reads the parquet tables it needs from that
folder and returns a DataFrame.  Jobs whose result is also a deliverable file write it
under the session's output folder (see ``loanrisk.sources.workspace``).  The SQL
constants beside some jobs state the same result for DuckDB over the same tables; the
test-suite compares the two.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.dates import (
    credit_date,
    credit_month_code,
    issue_date,
    weekday_monday0,
    year_month_code,
)
from loanrisk.functions.numeric import (
    mean_score,
    repaired_early_return,
    safe_ratio,
    sigmoid,
    snap,
    truncate_to_long,
    yes_no,
)
from loanrisk.functions.text import grade_ordinal, is_grade, tenure_lookup, tenure_years
from loanrisk.operators.ordering import rescale_by_rank
from loanrisk.operators.splits import split_halves
from loanrisk.operators.tables import align_schema, early_segment, join_submissions, stack_tables
from loanrisk.operators.transforms import (
    MeanFiller,
    OneHotFromVocabulary,
    Standardizer,
    VocabularyEncoder,
    values_by_column,
)
from loanrisk.plans.recipes import category_codes, encoded_vector_stages, prepare_basic, prepare_full
from loanrisk.schema import AUX_LABEL, CATEGORICAL_10, NUMERIC_21, PRIMARY_LABEL, SCORE_SCHEMA, TRAIN_SCHEMA
from loanrisk.sources.csv import csv_scan_encoded, csv_sink, prediction_sink
from loanrisk.sources.tables import read_table
from loanrisk.sources.workspace import job_dir


def _read(spark, d, name):
    return read_table(spark, d, name)


# --------------------------------------------------------------------------- text fields


def tenure_years_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employment tenure of each training loan in whole years (-1 when unknown)."""
    t = _read(spark, tables_dir, "loan_train")
    return t.select("loan_id", "work_year", tenure_years("work_year").alias("tenure"))


TENURE_YEARS_SQL = """
SELECT loan_id, work_year,
       COALESCE(TRY_CAST(regexp_extract(replace(work_year, '< 1', '0'), '[0-9]+', 0) AS INTEGER), -1) AS tenure
FROM loan_train
"""


def tenure_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lookup of the eleven tenure texts on every auxiliary row."""
    t = _read(spark, tables_dir, "loan_aux")
    return t.select("loan_id", "work_year", tenure_lookup("work_year").alias("tenure"))


TENURE_LOOKUP_SQL = """
SELECT loan_id, work_year,
       CAST(CASE work_year WHEN '< 1 year' THEN 0 WHEN '1 year' THEN 1 WHEN '2 years' THEN 2
            WHEN '3 years' THEN 3 WHEN '4 years' THEN 4 WHEN '5 years' THEN 5 WHEN '6 years' THEN 6
            WHEN '7 years' THEN 7 WHEN '8 years' THEN 8 WHEN '9 years' THEN 9 WHEN '10+ years' THEN 10
            ELSE -1 END AS INTEGER) AS tenure
FROM loan_aux
"""


def grade_ordinal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades as 1..7 and as 0..6 (the source classifier's numbering)."""
    t = _read(spark, tables_dir, "loan_train")
    return t.select("loan_id", "class", grade_ordinal("class", 1).alias("grade_1"),
                    grade_ordinal("class", 0).alias("grade_0"))


GRADE_ORDINAL_SQL = """
SELECT loan_id, "class",
       CASE WHEN "class" IN ('A','B','C','D','E','F','G') THEN CAST(instr('ABCDEFG', "class") AS INTEGER) END AS grade_1,
       CASE WHEN "class" IN ('A','B','C','D','E','F','G') THEN CAST(instr('ABCDEFG', "class") - 1 AS INTEGER) END AS grade_0
FROM loan_train
"""

# --------------------------------------------------------------------------- dates

_ISSUE_DATE_DUCK = """CASE
  WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(issue_date, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(issue_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(issue_date, '%Y/%m/%d') AS DATE)
END"""

_CREDIT_MON_DUCK = """CASE WHEN earlies_credit_mon IS NOT NULL THEN CAST(
  (CASE WHEN regexp_extract(earlies_credit_mon, '[0-9]+', 0) = '' THEN 2022
        WHEN TRY_CAST(regexp_extract(earlies_credit_mon, '[0-9]+', 0) AS INTEGER) < 22 THEN TRY_CAST(regexp_extract(earlies_credit_mon, '[0-9]+', 0) AS INTEGER) + 2000
        WHEN TRY_CAST(regexp_extract(earlies_credit_mon, '[0-9]+', 0) AS INTEGER) BETWEEN 23 AND 99 THEN TRY_CAST(regexp_extract(earlies_credit_mon, '[0-9]+', 0) AS INTEGER) + 1900
        ELSE TRY_CAST(regexp_extract(earlies_credit_mon, '[0-9]+', 0) AS INTEGER) END) * 100
  + (CASE WHEN regexp_extract(earlies_credit_mon, '[A-Za-z]+', 0) = '' THEN 0
        ELSE CASE lower(regexp_extract(earlies_credit_mon, '[A-Za-z]+', 0))
          WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5
          WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10
          WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END END) AS INTEGER) END"""


def issue_date_parts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue date of each training loan as a year-month code, month and weekday."""
    t = _read(spark, tables_dir, "loan_train")
    d = issue_date("issue_date")
    return t.select("loan_id", "issue_date", year_month_code(d).alias("issue_mon"),
                    F.month(d).cast("int").alias("issue_month"),
                    weekday_monday0(d).alias("issue_dayofweek"))


ISSUE_DATE_PARTS_SQL = f"""
WITH p AS (SELECT loan_id, issue_date, {_ISSUE_DATE_DUCK} AS d FROM loan_train)
SELECT loan_id, issue_date, CAST(year(d) * 100 + month(d) AS INTEGER) AS issue_mon,
       CAST(month(d) AS INTEGER) AS issue_month, CAST(isodow(d) - 1 AS INTEGER) AS issue_dayofweek
FROM p
"""


def credit_month_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-credit month code of every auxiliary row under the century rules."""
    t = _read(spark, tables_dir, "loan_aux")
    return t.select("loan_id", "earlies_credit_mon",
                    credit_month_code("earlies_credit_mon").alias("credit_mon"))


CREDIT_MONTH_CODE_SQL = f"""
SELECT loan_id, earlies_credit_mon, {_CREDIT_MON_DUCK} AS credit_mon FROM loan_aux
"""


def credit_date_parts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-credit month of every auxiliary row as a calendar date, year and month."""
    t = _read(spark, tables_dir, "loan_aux")
    d = credit_date("earlies_credit_mon")
    return t.select("loan_id", "earlies_credit_mon", d.alias("credit_date"),
                    F.year(d).cast("int").alias("credit_year"),
                    F.month(d).cast("int").alias("credit_month"))


def credit_history_span_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit-line length: issue month code minus first-credit month code."""
    t = _read(spark, tables_dir, "loan_train")
    im = year_month_code(issue_date("issue_date"))
    cm = credit_month_code("earlies_credit_mon")
    return t.select("loan_id", im.alias("issue_mon"), cm.alias("credit_mon"),
                    (im - cm).cast("int").alias("credit_line"))


CREDIT_HISTORY_SPAN_SQL = f"""
WITH p AS (SELECT loan_id, {_ISSUE_DATE_DUCK} AS d, {_CREDIT_MON_DUCK} AS credit_mon FROM loan_train)
SELECT loan_id, CAST(year(d) * 100 + month(d) AS INTEGER) AS issue_mon, credit_mon,
       CAST(year(d) * 100 + month(d) - credit_mon AS INTEGER) AS credit_line
FROM p
"""

# --------------------------------------------------------------------------- numbers


def loan_ratios_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean credit score and loan-to-instalment ratio of each training loan."""
    t = _read(spark, tables_dir, "loan_train")
    return t.select("loan_id", mean_score().alias("scoring"),
                    safe_ratio("total_loan", "monthly_payment").alias("totloan_monpay"))


LOAN_RATIOS_SQL = """
SELECT loan_id, (scoring_high + scoring_low) / 2 AS scoring,
       total_loan / NULLIF(monthly_payment, 0) AS totloan_monpay
FROM loan_train
"""


def early_return_flags_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired early-repayment count and the yes/no risk flags."""
    t = _read(spark, tables_dir, "loan_train")
    early = repaired_early_return()
    return t.select(
        "loan_id", early.cast("long").alias("early_return"), yes_no(early).alias("early_return_yn"),
        yes_no("house_exist").alias("house_yn"), yes_no("del_in_18month").alias("del_in_18month_yn"),
        yes_no("pub_dero_bankrup").alias("pub_dero_bankrup_yn"), is_grade("class", "A").alias("class_a"),
    )


EARLY_RETURN_FLAGS_SQL = """
WITH r AS (SELECT *, CASE WHEN early_return = 0 AND early_return_amount > 0 THEN 1 ELSE early_return END AS er FROM loan_train)
SELECT loan_id, CAST(er AS BIGINT) AS early_return,
  CAST(CASE WHEN er >= 1 THEN 1 WHEN er = 0 THEN 0 END AS INTEGER) AS early_return_yn,
  CAST(CASE WHEN house_exist >= 1 THEN 1 WHEN house_exist = 0 THEN 0 END AS INTEGER) AS house_yn,
  CAST(CASE WHEN del_in_18month >= 1 THEN 1 WHEN del_in_18month = 0 THEN 0 END AS INTEGER) AS del_in_18month_yn,
  CAST(CASE WHEN pub_dero_bankrup >= 1 THEN 1 WHEN pub_dero_bankrup = 0 THEN 0 END AS INTEGER) AS pub_dero_bankrup_yn,
  CAST(CASE WHEN "class" = 'A' THEN 1 ELSE 0 END AS INTEGER) AS class_a
FROM r
"""


def amounts_as_integers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan amounts truncated toward zero to 64-bit integers."""
    t = _read(spark, tables_dir, "loan_train")
    cols = ["total_loan", "monthly_payment", "recircle_b", "early_return_amount"]
    return t.select("loan_id", *[truncate_to_long(c).alias(c) for c in cols])


AMOUNTS_AS_INTEGERS_SQL = """
SELECT loan_id, CAST(trunc(total_loan) AS BIGINT) AS total_loan, CAST(trunc(monthly_payment) AS BIGINT) AS monthly_payment,
       CAST(trunc(recircle_b) AS BIGINT) AS recircle_b, CAST(trunc(early_return_amount) AS BIGINT) AS early_return_amount
FROM loan_train
"""

# --------------------------------------------------------------------------- submissions


def snap_scores_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted probabilities snapped to 0 below 0.5 and to 1 above 0.7.

    Writes the snapped ``(id, isDefault)`` table of each submission, one folder each.
    """
    s = _read(spark, tables_dir, "loan_submissions")
    out = s.select("submission", "id", snap("isDefault", 0.5, 0.7).alias("isDefault"))
    (out.write.mode("overwrite").partitionBy("submission").option("header", "true")
        .csv(job_dir(spark, "snap_scores")))
    return out


SNAP_SCORES_SQL = """
SELECT submission, id, CASE WHEN isDefault < 0.5 THEN 0e0 WHEN isDefault > 0.7 THEN 1e0 ELSE isDefault END AS isDefault
FROM loan_submissions
"""


def normalize_scores_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per submission: min-max scaled scores (NULL read as 0) and the logistic sigmoid."""
    s = _read(spark, tables_dir, "loan_submissions")
    filled = s.withColumn("_p0", F.coalesce(F.col("isDefault"), F.lit(0.0)))
    stats = filled.groupBy("submission").agg(F.min("_p0").alias("_lo"), F.max("_p0").alias("_hi"))
    # one row per submission file: a small side
    joined = filled.join(stats, "submission")
    return joined.select(
        "submission", "id",
        F.when(F.col("_hi") > F.col("_lo"),
               (F.col("_p0") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).alias("minmax"),
        sigmoid("isDefault").alias("sigmoid"),
    )


NORMALIZE_SCORES_SQL = """
WITH f AS (SELECT submission, id, isDefault, COALESCE(isDefault, 0) AS p0 FROM loan_submissions),
     s AS (SELECT submission, min(p0) AS lo, max(p0) AS hi FROM f GROUP BY submission)
SELECT f.submission, f.id, CASE WHEN hi > lo THEN (p0 - lo) / (hi - lo) END AS minmax,
       1 / (1 + exp(-isDefault)) AS sigmoid
FROM f JOIN s USING (submission)
"""


def average_fold_scores_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the non-NULL scores the submission files give each id."""
    s = _read(spark, tables_dir, "loan_submissions")
    return s.groupBy("id").agg(F.avg("isDefault").alias("isDefault"),
                               F.count("isDefault").cast("int").alias("n_scores"))


AVERAGE_FOLD_SCORES_SQL = """
SELECT id, avg(isDefault) AS isDefault, CAST(count(isDefault) AS INTEGER) AS n_scores
FROM loan_submissions GROUP BY id
"""

BLEND_NAMES = ["sub_a", "sub_b", "sub_c", "sub_d", "sub_e", "sub_f"]


def blend_rule(scores: list[str], low: float = 0.07, near: float = 0.1, cap: float = 0.2,
               high: float = 0.8, quorum: int = 4):
    """First-match blend of several scores; any NULL score gives NULL."""
    s = F.array(*[F.col(c) for c in scores])
    lo = F.array_min(s)
    below = F.size(F.filter(s, lambda x: x < F.lit(low)))
    any_null = F.exists(s, lambda x: x.isNull())
    n = len(scores)
    rule = (
        F.when(below == n, F.lit(0.0))
        .when(below >= quorum, F.lit(0.0))
        .when((lo < F.lit(near)) & (F.array_max(s) < F.lit(cap)), lo / 2)
        .when(F.forall(s, lambda x: x > F.lit(high)), F.lit(1.0))
        .otherwise(lo)
    )
    return F.when(~any_null, rule)


def blend_submissions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blend of the six submission files by the fixed first-match rules.

    Writes the blended ``(id, isDefault)`` table.
    """
    s = _read(spark, tables_dir, "loan_submissions")
    wide = join_submissions(s, BLEND_NAMES)
    out = wide.select("id", blend_rule(BLEND_NAMES).alias("isDefault"))
    prediction_sink(out, job_dir(spark, "blend_submissions"), key="id", score="isDefault")
    return out


BLEND_SUBMISSIONS_SQL = """
WITH w AS (
  SELECT id,
    first(isDefault) FILTER (WHERE submission = 'sub_a') AS a, first(isDefault) FILTER (WHERE submission = 'sub_b') AS b,
    first(isDefault) FILTER (WHERE submission = 'sub_c') AS c, first(isDefault) FILTER (WHERE submission = 'sub_d') AS d,
    first(isDefault) FILTER (WHERE submission = 'sub_e') AS e, first(isDefault) FILTER (WHERE submission = 'sub_f') AS f,
    count(DISTINCT submission) FILTER (WHERE submission IN ('sub_a','sub_b','sub_c','sub_d','sub_e','sub_f')) AS nf
  FROM loan_submissions GROUP BY id),
v AS (SELECT id, a, b, c, d, e, f,
   (a < 0.07e0)::INT + (b < 0.07e0)::INT + (c < 0.07e0)::INT + (d < 0.07e0)::INT + (e < 0.07e0)::INT + (f < 0.07e0)::INT AS nb,
   least(a, b, c, d, e, f) AS mn, greatest(a, b, c, d, e, f) AS mx
  FROM w WHERE nf = 6)
SELECT id, CASE WHEN a IS NULL OR b IS NULL OR c IS NULL OR d IS NULL OR e IS NULL OR f IS NULL THEN NULL
  WHEN nb = 6 THEN 0e0 WHEN nb >= 4 THEN 0e0 WHEN mn < 0.1e0 AND mx < 0.2e0 THEN mn / 2
  WHEN mn > 0.8e0 THEN 1e0 ELSE mn END AS isDefault
FROM v
"""


def rescale_by_rank_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submission ``sub_c`` rescaled by rank: bottom 60% to 0, then 0.2p, 2p, top 15% to 1."""
    s = _read(spark, tables_dir, "loan_submissions").where(F.col("submission") == "sub_c")
    return rescale_by_rank(s.select("id", "isDefault"), score="isDefault", key="id")


RESCALE_BY_RANK_SQL = """
WITH r AS (SELECT id, isDefault AS p, row_number() OVER (ORDER BY isDefault, id) - 1 AS i,
                  count(*) OVER () AS n
           FROM loan_submissions WHERE submission = 'sub_c' AND isDefault IS NOT NULL)
SELECT id, CASE WHEN i < floor(n * 6 / 10) THEN 0e0 WHEN i < floor(n * 8 / 10) THEN p * 0.2e0
                WHEN i < floor(n * 85 / 100) THEN p * 2e0 ELSE 1e0 END AS isDefault
FROM r
"""


def _sub(spark, tables_dir, name):
    s = _read(spark, tables_dir, "loan_submissions").where(F.col("submission") == name)
    return s.select(F.col("id").alias("loan_id"), F.col("isDefault").alias("p")).dropDuplicates(["loan_id"])


def score_band_filter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring loans whose ``sub_b`` probability lies strictly between 0.03 and 0.10."""
    score = _read(spark, tables_dir, "loan_score")
    p = _sub(spark, tables_dir, "sub_b").where((F.col("p") > 0.03) & (F.col("p") < 0.10))
    return score.join(p, "loan_id", "inner")


SCORE_BAND_FILTER_SQL = """
SELECT s.*, p.isDefault AS p FROM loan_score s
JOIN (SELECT DISTINCT id, isDefault FROM loan_submissions WHERE submission = 'sub_b') p ON p.id = s.loan_id
WHERE p.isDefault > 0.03e0 AND p.isDefault < 0.10e0
"""


def hard_label_sink_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard default labels (``p >= 0.5``) from submission ``sub_d``, in the label layout.

    Writes a headed CSV with ``user_id, loan_id, is_default_predicted``.
    """
    score = _read(spark, tables_dir, "loan_score").select("user_id", "loan_id")
    p = _sub(spark, tables_dir, "sub_d").where(F.col("p").isNotNull())
    out = score.join(p, "loan_id").select(
        "user_id", "loan_id", (F.col("p") >= 0.5).cast("int").alias("is_default_predicted"))
    prediction_sink(out, job_dir(spark, "hard_label_sink"), layout="labels",
                    score="is_default_predicted")
    return out


HARD_LABEL_SINK_SQL = """
SELECT s.user_id, s.loan_id, CAST(p.isDefault >= 0.5e0 AS INTEGER) AS is_default_predicted
FROM loan_score s JOIN (SELECT DISTINCT id, isDefault FROM loan_submissions WHERE submission = 'sub_d') p ON p.id = s.loan_id
WHERE p.isDefault IS NOT NULL
"""


def pseudo_labels(train: DataFrame, score: DataFrame, preds: DataFrame, lo: float = 0.5,
                  hi: float = 0.68, key: str = "loan_id", p: str = "p") -> DataFrame:
    """Training rows (``pseudo = 0``) plus confidently scored rows with a pseudo-label.

    ``p < lo`` gives label 0 and ``p > hi`` label 1; the rest is dropped.
    """
    confident = preds.where((F.col(p) < lo) | (F.col(p) > hi)).select(
        key, (F.col(p) > hi).cast("long").alias(PRIMARY_LABEL))
    added = score.join(confident, key, "inner").withColumn("pseudo", F.lit(1))
    base = train.withColumn("pseudo", F.lit(0))
    return align_schema(base, base).unionByName(align_schema(added, base))


def pseudo_label_training_set_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training loans plus scoring loans with a confident ``sub_a`` probability.

    Writes the extended training table.
    """
    train = _read(spark, tables_dir, "loan_train")
    score = _read(spark, tables_dir, "loan_score")
    out = pseudo_labels(train, score, _sub(spark, tables_dir, "sub_a"))
    out.write.mode("overwrite").parquet(job_dir(spark, "pseudo_label_training_set"))
    return out


PSEUDO_LABEL_TRAINING_SET_SQL = """
SELECT t.*, 0 AS pseudo FROM loan_train t
UNION ALL
SELECT s.*, CAST(p.isDefault > 0.68e0 AS BIGINT) AS isDefault, 1 AS pseudo
FROM loan_score s JOIN (SELECT DISTINCT id, isDefault FROM loan_submissions WHERE submission = 'sub_a') p ON p.id = s.loan_id
WHERE p.isDefault < 0.5e0 OR p.isDefault > 0.68e0
"""

# --------------------------------------------------------------------------- tables


def preview_first_rows_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five scoring loans with the smallest ``loan_id``, all columns."""
    return _read(spark, tables_dir, "loan_score").orderBy("loan_id").limit(5)


PREVIEW_FIRST_ROWS_SQL = "SELECT * FROM loan_score ORDER BY loan_id LIMIT 5"


def segment_split_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring loans split into early repayers and the rest."""
    s = _read(spark, tables_dir, "loan_score")
    return s.select("loan_id", "early_return", early_segment().alias("segment"))


SEGMENT_SPLIT_SQL = """
SELECT loan_id, early_return, CASE WHEN early_return IS NOT DISTINCT FROM 0 THEN 'none' ELSE 'early' END AS segment
FROM loan_score
"""


def stacked_sources(train: DataFrame, score: DataFrame, aux: DataFrame) -> DataFrame:
    """Training, scoring and auxiliary loans on the primary schema with source tags."""
    primary_cols = [c for c in train.columns if c != PRIMARY_LABEL]
    t = train.select(F.lit("train").alias("source"), *primary_cols,
                     F.col(PRIMARY_LABEL).alias("is_default"), F.lit(1).alias("is_primary"))
    s = score.select(F.lit("score").alias("source"), *primary_cols,
                     F.lit(None).cast("long").alias("is_default"), F.lit(1).alias("is_primary"))
    like = t
    a = aux.withColumn("source", F.lit("aux")).withColumn("is_primary", F.lit(0))
    return stack_tables(t, align_schema(s, like), align_schema(a.withColumn("is_default", F.col(AUX_LABEL)), like))


def stack_loan_sources_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three loan tables stacked on the primary schema with a source tag."""
    train, score, aux = (_read(spark, tables_dir, n) for n in ("loan_train", "loan_score", "loan_aux"))
    return stacked_sources(train, score, aux)


STACK_LOAN_SOURCES_SQL = """
SELECT 'train' AS source, * EXCLUDE (isDefault), isDefault AS is_default, 1 AS is_primary FROM loan_train
UNION ALL
SELECT 'score' AS source, *, CAST(NULL AS BIGINT) AS is_default, 1 AS is_primary FROM loan_score
UNION ALL
SELECT 'aux', loan_id, user_id, total_loan, year_of_loan, interest, monthly_payment, "class", employer_type, industry,
  work_year, house_exist, censor_status, issue_date, "use", post_code, region, debt_loan_ratio, del_in_18month,
  scoring_low, scoring_high, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), pub_dero_bankrup, recircle_b, recircle_u,
  initial_list_status, CAST(NULL AS BIGINT), earlies_credit_mon, title, policy_code, f0, f1, f2, f3, f4,
  early_return, early_return_amount, early_return_amount_3mon, is_default, 0
FROM loan_aux
"""


def prepare_loans_full_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full feature recipe per training loan (codes fitted over train and score)."""
    train = _read(spark, tables_dir, "loan_train")
    score = _read(spark, tables_dir, "loan_score")
    codes = category_codes([train, score], ["employer_type", "industry"])
    out = prepare_full(train, codes)
    derived = ["issue_mon", "issue_date_dayofweek", "credit_mon", "credit_line", "work_year",
               "grade", "scoring", "totloan_monpay", "early_return", "early_return_yn", "house_yn",
               "del_in_18month_yn", "pub_dero_bankrup_yn", "class_a", "employer_type_code",
               "industry_code"]
    raw = [f.name for f in train.schema.fields
           if f.name not in derived and f.name not in ("loan_id", "issue_date", "policy_code")
           and f.dataType.typeName() in ("long", "double")]
    return out.select("loan_id", *derived, *raw)


def prepare_loans_basic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basic feature recipe on training and scoring loans."""
    train = _read(spark, tables_dir, "loan_train")
    score = _read(spark, tables_dir, "loan_score")
    codes = category_codes([train, score], ["employer_type", "industry"])
    cols = ["loan_id", "work_year", "grade", "issue_date_month", "issue_date_dayofweek",
            "earliesCreditYear", "earliesCreditMon", "employer_type_code", "industry_code"]
    t = prepare_basic(train, codes).select(F.lit("train").alias("source"), *cols)
    s = prepare_basic(score, codes).select(F.lit("score").alias("source"), *cols)
    return t.unionByName(s)


# --------------------------------------------------------------------------- encoders


def label_encode_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer type and industry codes fitted once over training and scoring loans."""
    train = _read(spark, tables_dir, "loan_train")
    score = _read(spark, tables_dir, "loan_score")
    codes = category_codes([train, score], ["employer_type", "industry"])
    pick = ["loan_id", "employer_type_code", "industry_code"]
    t = codes.transform(train).select(F.lit("train").alias("source"), *pick)
    s = codes.transform(score).select(F.lit("score").alias("source"), *pick)
    return t.unionByName(s)


LABEL_ENCODE_SQL = """
WITH v_e AS (SELECT e, CAST(row_number() OVER (ORDER BY e) - 1 AS INTEGER) AS c FROM
               (SELECT DISTINCT employer_type AS e FROM (SELECT employer_type FROM loan_train UNION ALL SELECT employer_type FROM loan_score) WHERE employer_type IS NOT NULL)),
     v_i AS (SELECT i, CAST(row_number() OVER (ORDER BY i) - 1 AS INTEGER) AS c FROM
               (SELECT DISTINCT industry AS i FROM (SELECT industry FROM loan_train UNION ALL SELECT industry FROM loan_score) WHERE industry IS NOT NULL)),
     u AS (SELECT 'train' AS source, loan_id, employer_type, industry FROM loan_train
           UNION ALL SELECT 'score', loan_id, employer_type, industry FROM loan_score)
SELECT u.source, u.loan_id, v_e.c AS employer_type_code, v_i.c AS industry_code
FROM u LEFT JOIN v_e ON u.employer_type = v_e.e LEFT JOIN v_i ON u.industry = v_i.i
"""


def vocabulary_encode_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten category columns of scoring loans as positions in the training vocabulary."""
    train = _read(spark, tables_dir, "loan_train")
    score = _read(spark, tables_dir, "loan_score")
    enc = VocabularyEncoder(inputCols=CATEGORICAL_10, unseenCode=-1).fit(train)
    return enc.transform(score).select("loan_id", *CATEGORICAL_10)


def _vocab_sql(cols):
    ctes, joins, sel = [], [], []
    for i, c in enumerate(cols):
        ctes.append(f'v{i} AS (SELECT "{c}" AS v, CAST(row_number() OVER (ORDER BY "{c}") - 1 AS INTEGER) AS k '
                    f'FROM (SELECT DISTINCT "{c}" FROM loan_train WHERE "{c}" IS NOT NULL))')
        joins.append(f'LEFT JOIN v{i} ON s."{c}" = v{i}.v')
        sel.append(f'COALESCE(v{i}.k, -1) AS "{c}"')
    return ("WITH " + ",\n".join(ctes) + "\nSELECT s.loan_id, " + ", ".join(sel)
            + "\nFROM loan_score s " + " ".join(joins))


VOCABULARY_ENCODE_SQL = _vocab_sql(CATEGORICAL_10)

ONE_HOT_COLUMNS = ["censor_status", "initial_list_status", "policy_code"]


def one_hot_encode_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator columns for three code columns, one per value seen in training."""
    train = _read(spark, tables_dir, "loan_train")
    score = _read(spark, tables_dir, "loan_score")
    vocab = values_by_column(train, ONE_HOT_COLUMNS)
    hot = OneHotFromVocabulary(inputCols=ONE_HOT_COLUMNS, vocabularies=vocab)
    return hot.transform(score).select("loan_id", *hot.indicator_names())


def mean_impute_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL cells of eight scoring columns filled with the training means."""
    cols = ["debt_loan_ratio", "pub_dero_bankrup", "recircle_u", "f0", "f1", "f2", "f3", "f4"]
    train = _read(spark, tables_dir, "loan_train")
    score = _read(spark, tables_dir, "loan_score")
    return MeanFiller(inputCols=cols).fit(train).transform(score).select("loan_id", *cols)


MEAN_IMPUTE_SQL = """
WITH m AS (SELECT avg(debt_loan_ratio) a, avg(pub_dero_bankrup) b, avg(recircle_u) c, avg(f0) d0, avg(f1) d1,
                  avg(f2) d2, avg(f3) d3, avg(f4) d4 FROM loan_train)
SELECT loan_id, COALESCE(debt_loan_ratio, a) AS debt_loan_ratio, COALESCE(pub_dero_bankrup, b) AS pub_dero_bankrup,
       COALESCE(recircle_u, c) AS recircle_u, COALESCE(f0, d0) AS f0, COALESCE(f1, d1) AS f1, COALESCE(f2, d2) AS f2,
       COALESCE(f3, d3) AS f3, COALESCE(f4, d4) AS f4
FROM loan_score, m
"""


def zscore_against_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """21 numeric scoring columns as z-scores against training mean and sample deviation."""
    train = _read(spark, tables_dir, "loan_train")
    score = _read(spark, tables_dir, "loan_score")
    st = Standardizer(inputCols=NUMERIC_21, ddof=1, nullAs="zero", constantAs="null").fit(train)
    return st.transform(score).select("loan_id", *NUMERIC_21)


def _z_sql(source, fit, ddof_fn, null_rule, const_rule):
    stats = ", ".join(f'avg("{c}") AS m_{i}, {ddof_fn}("{c}") AS s_{i}' for i, c in enumerate(NUMERIC_21))
    cols = []
    for i, c in enumerate(NUMERIC_21):
        z = f'CASE WHEN s_{i} = 0 THEN {const_rule} ELSE ("{c}" - m_{i}) / s_{i} END'
        if null_rule == "zero":
            z = f'CASE WHEN "{c}" IS NULL THEN 0e0 ELSE {z} END'
        cols.append(f'CAST({z} AS DOUBLE) AS "{c}"')
    return f"WITH st AS (SELECT {stats} FROM {fit}) SELECT loan_id, {', '.join(cols)} FROM {source}, st"


ZSCORE_AGAINST_SQL = _z_sql("loan_score", "loan_train", "stddev_samp", "zero", "NULL")


def standard_scale_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """21 numeric training columns standardised by their own mean and population deviation."""
    train = _read(spark, tables_dir, "loan_train")
    st = Standardizer(inputCols=NUMERIC_21, ddof=0, nullAs="keep", constantAs="zero").fit(train)
    return st.transform(train).select("loan_id", *NUMERIC_21)


STANDARD_SCALE_SQL = _z_sql("loan_train", "loan_train", "stddev_pop", "keep", "0e0")


def feature_vector_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31-value model input of each scoring loan as an array of doubles."""
    train = _read(spark, tables_dir, "loan_train")
    score = _read(spark, tables_dir, "loan_score")
    model = Pipeline(stages=encoded_vector_stages()).fit(train)
    return model.transform(score).select("loan_id", vector_to_array("features").alias("features"))


# --------------------------------------------------------------------------- files


def halves_of(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` in two parts by ``loan_id`` order (first ``floor(n/2)`` rows, the rest)."""
    parted = split_halves(df, "loan_id")
    parted.write.mode("overwrite").partitionBy("part").parquet(folder)
    return parted


def split_into_halves_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pre-encoded table written as two part folders, first half by ``loan_id``."""
    enc = _read(spark, tables_dir, "loan_encoded")
    folder = job_dir(spark, "split_into_halves")
    halves_of(enc, folder)
    return spark.read.parquet(folder).select("loan_id", F.col("part").cast("int"))


SPLIT_INTO_HALVES_SQL = """
SELECT loan_id, CASE WHEN row_number() OVER (ORDER BY loan_id) <= (SELECT count(*) FROM loan_encoded) // 2 THEN 1 ELSE 2 END AS part
FROM loan_encoded
"""


def loan_csv_roundtrip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``loan_train`` exported as ISO-8859-1 headed CSV and read back under its schema."""
    train = _read(spark, tables_dir, "loan_train")
    folder = job_dir(spark, "loan_csv_roundtrip")
    csv_sink(train, folder, encoding="ISO-8859-1")
    return csv_scan_encoded(spark, folder, "ISO-8859-1", TRAIN_SCHEMA)


LOAN_CSV_ROUNDTRIP_SQL = "SELECT * FROM loan_train"


def class_weights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training weights: defaults times 5, times 10, and balanced by class ratio."""
    train = _read(spark, tables_dir, "loan_train").select("loan_id", PRIMARY_LABEL)
    counts = train.groupBy(PRIMARY_LABEL).agg(F.count(F.lit(1)).alias("_nc"))
    total = counts.agg(F.sum("_nc").alias("_n"))
    # both sides hold one row per label value
    lab = counts.withColumn("_k", F.lit(0)).join(total.withColumn("_k", F.lit(0)), "_k")
    joined = train.join(lab, PRIMARY_LABEL)
    y = F.col(PRIMARY_LABEL) == 1
    return joined.select(
        "loan_id", PRIMARY_LABEL,
        F.when(y, F.lit(5.0)).otherwise(F.lit(1.0)).alias("w5"),
        F.when(y, F.lit(10.0)).otherwise(F.lit(1.0)).alias("w10"),
        (F.col("_n") / (F.lit(2.0) * F.col("_nc"))).alias("w_balanced"),
    )


CLASS_WEIGHTS_SQL = """
SELECT loan_id, isDefault, CASE WHEN isDefault = 1 THEN 5e0 ELSE 1e0 END AS w5,
       CASE WHEN isDefault = 1 THEN 10e0 ELSE 1e0 END AS w10,
       (count(*) OVER ()) / (2e0 * count(*) OVER (PARTITION BY isDefault)) AS w_balanced
FROM loan_train
"""
