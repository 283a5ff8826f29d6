"""Feature recipes: from raw loan rows to model-ready columns.

* ``prepare_full``  - date codes, credit span, tenure, grade, ratios, repaired counts,
  risk flags and category codes (the two-round workflow's recipe).
* ``prepare_basic`` - tenure, grade, issue month and weekday, first-credit year and
  month and category codes (the one-round workflow's recipe).
* ``numeric_grade_stages`` / ``encoded_vector_stages`` - fitted MLlib stages that turn
  loans into a ``features`` vector, saved and reloaded with the model.

Each recipe is a single projection over the input, so Catalyst fuses it into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.dates import (
    credit_date,
    credit_month_code,
    issue_date,
    weekday_monday0,
    year_month_code,
)
from loanrisk.functions.numeric import mean_score, repaired_early_return, safe_ratio, yes_no
from loanrisk.functions.text import grade_ordinal, is_grade, tenure_lookup, tenure_years
from loanrisk.operators.transforms import MeanFiller, Standardizer, VocabularyEncoder
from loanrisk.schema import CATEGORICAL_10, NUMERIC_21


def category_codes(tables: Sequence[DataFrame], cols: Sequence[str]):
    """A vocabulary fitted once over several tables together (codes agree across them).

    Unseen and NULL values stay NULL.
    """
    stacked = None
    for t in tables:
        part = t.select(*cols)
        stacked = part if stacked is None else stacked.unionByName(part)
    return VocabularyEncoder(inputCols=list(cols), outputCols=[f"{c}_code" for c in cols],
                             unseenCode=None).fit(stacked)


def prepare_full(df: DataFrame, codes=None) -> DataFrame:
    """The full recipe; keeps the other raw columns, drops ``issue_date`` and ``policy_code``."""
    d = issue_date("issue_date")
    issue_mon = year_month_code(d)
    credit_mon = credit_month_code("earlies_credit_mon")
    early = repaired_early_return()
    derived = {
        "issue_mon": issue_mon,
        "issue_date_dayofweek": weekday_monday0(d),
        "credit_mon": credit_mon,
        "credit_line": (issue_mon - credit_mon).cast("int"),
        "work_year": tenure_years("work_year"),
        "grade": grade_ordinal("class"),
        "scoring": mean_score(),
        "totloan_monpay": safe_ratio("total_loan", "monthly_payment"),
        "early_return": early,
        "early_return_yn": yes_no(early),
        "house_yn": yes_no("house_exist"),
        "del_in_18month_yn": yes_no("del_in_18month"),
        "pub_dero_bankrup_yn": yes_no("pub_dero_bankrup"),
        "class_a": is_grade("class", "A"),
    }
    out = df.withColumns(derived)
    if codes is not None:
        out = codes.transform(out)
    return out.drop("issue_date", "policy_code")


def prepare_basic(df: DataFrame, codes=None) -> DataFrame:
    """The basic recipe; drops both date texts."""
    d = issue_date("issue_date")
    cd = credit_date("earlies_credit_mon")
    derived = {
        "work_year": tenure_years("work_year"),
        "grade": grade_ordinal("class"),
        "issue_date_month": F.month(d).cast("int"),
        "issue_date_dayofweek": weekday_monday0(d),
        "earliesCreditYear": F.year(cd).cast("int"),
        "earliesCreditMon": F.month(cd).cast("int"),
    }
    out = df.withColumns(derived)
    if codes is not None:
        out = codes.transform(out)
    return out.drop("issue_date", "earlies_credit_mon")


def prepare_adversarial(df: DataFrame) -> DataFrame:
    """Recipe of the source classifier: exact tenure lookup, grades 0..6, month codes."""
    d = issue_date("issue_date")
    return df.withColumns({
        "work_year": tenure_lookup("work_year"),
        "class": grade_ordinal("class", base=0),
        "issue_mon": year_month_code(d),
        "earlies_credit_mon": credit_month_code("earlies_credit_mon"),
    }).drop("issue_date")


# --------------------------------------------------------------------------- MLlib stages

GRADE_SQL = (
    "SELECT *, CAST(COALESCE(try_element_at(map('A',1,'B',2,'C',3,'D',4,'E',5,'F',6,'G',7), "
    "`class`), 0) AS DOUBLE) AS grade_num FROM __THIS__"
)


def numeric_grade_stages(numeric: Sequence[str] = NUMERIC_21, out: str = "features"):
    """21 numeric columns with NULLs at the training mean, and grade A..G as 1..7 (else 0)."""
    filled = [f"{c}__f" for c in numeric]
    return [
        SQLTransformer(statement=GRADE_SQL),
        MeanFiller(inputCols=list(numeric), outputCols=filled),
        VectorAssembler(inputCols=filled + ["grade_num"], outputCol=out),
    ]


def encoded_vector_stages(out: str = "features", null_as: str = "zero",
                          numeric: Sequence[str] = NUMERIC_21,
                          categorical: Sequence[str] = CATEGORICAL_10):
    """The 31-value input: 21 z-scores (sample deviation), then 10 vocabulary codes.

    ``null_as`` is ``'zero'`` (a NULL number gives 0) or ``'origin'`` (it gives
    ``(0 - mean) / deviation``).  A zero deviation gives 0, so no element is NULL.
    """
    z = [f"{c}__z" for c in numeric]
    v = [f"{c}__v" for c in categorical]
    return [
        Standardizer(inputCols=list(numeric), outputCols=z, ddof=1, nullAs=null_as, constantAs="zero"),
        VocabularyEncoder(inputCols=list(categorical), outputCols=v, unseenCode=-1),
        VectorAssembler(inputCols=z + v, outputCol=out),
    ]


def vector_columns(prefix_numeric=NUMERIC_21, categorical=CATEGORICAL_10) -> list[str]:
    return [f"{c}__z" for c in prefix_numeric] + [f"{c}__v" for c in categorical]
