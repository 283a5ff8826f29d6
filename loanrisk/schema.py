"""Column roles and declared schemas of the loan tables.

Every job names its columns through these lists instead of re-typing them, so a
change of role (a new numeric column, a renamed label) is made in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 numeric model inputs, in the order of the 31-value feature vector.
NUMERIC_21 = [
    "total_loan", "year_of_loan", "interest", "monthly_payment", "debt_loan_ratio",
    "del_in_18month", "scoring_low", "scoring_high", "known_outstanding_loan", "known_dero",
    "pub_dero_bankrup", "recircle_b", "recircle_u", "f0", "f1", "f2", "f3", "f4",
    "early_return", "early_return_amount", "early_return_amount_3mon",
]

# The 10 categorical model inputs, in vector order after the numeric block.
CATEGORICAL_10 = [
    "class", "employer_type", "industry", "work_year", "house_exist", "censor_status",
    "use", "initial_list_status", "app_type", "policy_code",
]

IDS = ["loan_id", "user_id"]
PRIMARY_LABEL = "isDefault"
AUX_LABEL = "is_default"

# Columns the primary table has and the auxiliary table lacks.
PRIMARY_ONLY = ["known_outstanding_loan", "known_dero", "app_type"]
# Columns the auxiliary table has and the primary table lacks.
AUX_ONLY = ["sub_class", "work_type", "house_loan_status", "marriage", "offsprings", "f5"]

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()

# Declared schema of the scoring table; the training table adds the label.
SCORE_FIELDS = [
    ("loan_id", _L), ("user_id", _L), ("total_loan", _D), ("year_of_loan", _L),
    ("interest", _D), ("monthly_payment", _D), ("class", _S), ("employer_type", _S),
    ("industry", _S), ("work_year", _S), ("house_exist", _L), ("censor_status", _L),
    ("issue_date", _S), ("use", _L), ("post_code", _L), ("region", _L),
    ("debt_loan_ratio", _D), ("del_in_18month", _L), ("scoring_low", _D),
    ("scoring_high", _D), ("known_outstanding_loan", _L), ("known_dero", _L),
    ("pub_dero_bankrup", _D), ("recircle_b", _D), ("recircle_u", _D),
    ("initial_list_status", _L), ("app_type", _L), ("earlies_credit_mon", _S),
    ("title", _L), ("policy_code", _L), ("f0", _D), ("f1", _D), ("f2", _D), ("f3", _D),
    ("f4", _D), ("early_return", _L), ("early_return_amount", _D),
    ("early_return_amount_3mon", _D),
]

# Number columns that nearest-neighbour imputation compares and fills: all but ids and the constant code.
NEIGHBOUR_COLUMNS = [n for n, t in SCORE_FIELDS if t is not _S and n not in (*IDS, "policy_code")]


def _struct(fields) -> T.StructType:
    return T.StructType(
        [T.StructField(n, t, nullable=n not in IDS) for n, t in fields]
    )


SCORE_SCHEMA = _struct(SCORE_FIELDS)
TRAIN_SCHEMA = _struct(SCORE_FIELDS + [(PRIMARY_LABEL, _L)])
AUX_SCHEMA = _struct(
    [f for f in SCORE_FIELDS if f[0] not in PRIMARY_ONLY]
    + [("sub_class", _S), ("work_type", _S), ("house_loan_status", _L), ("marriage", _L),
       ("offsprings", _L), ("f5", _D), (AUX_LABEL, _L)]
)
SUBMISSION_SCHEMA = T.StructType([
    T.StructField("submission", _S, False),
    T.StructField("id", _L, False),
    T.StructField("isDefault", _D, True),
])

SCHEMAS = {
    "loan_train": TRAIN_SCHEMA,
    "loan_score": SCORE_SCHEMA,
    "loan_aux": AUX_SCHEMA,
    "loan_submissions": SUBMISSION_SCHEMA,
}

# One-hot families of the pre-encoded table, by column-name prefix.
ENCODED_FAMILIES = [
    "class_", "employer_type_", "censor_status_", "use_", "initial_list_status_",
    "policy_code_",
]


def numeric_columns(df, exclude=()) -> list[str]:
    """Names of the bigint/int/double columns of ``df`` in order, less ``exclude``."""
    kinds = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, kinds) and f.name not in set(exclude)
    ]


def string_columns(df, exclude=()) -> list[str]:
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in set(exclude)
    ]
