"""Feature engineering and survival statistics for ship passengers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

PASSENGER_FEATURES = ["pclass", "person_group", "age", "sibsp"]
ADULT_AGE = 16


def person_group(adult_age: float = ADULT_AGE) -> Column:
    """Encode a child or missing age as 0, otherwise ``male`` as 1, ``female`` as 2 and any other sex as -1."""
    return expr(f"""double(CASE
            WHEN age IS NULL OR age < {adult_age} THEN 0 WHEN sex = 'male' THEN 1 WHEN sex = 'female' THEN 2 ELSE -1
        END)""")


def with_passenger_features(
    passengers: DataFrame, age_fill_value: float = 0.0
) -> DataFrame:
    """Add the survival ``label`` and ``person_group`` columns, and impute missing ages."""
    return passengers.withColumns(
        {
            "label": col("survived").cast("double"),
            "person_group": person_group(),
            "age": coalesce("age", lit(age_fill_value)),
        }
    )


def compute_survival_profile(passengers: DataFrame) -> DataFrame:
    """Aggregate survival statistics by passenger class and person group. The mean age excludes nulls."""
    return passengers.groupBy("pclass", person_group().alias("person_group")).agg(
        expr("count(*) AS n_passengers"),
        expr("sum(survived) AS n_survived"),
        expr("count_if(age IS NULL) AS n_age_missing"),
        expr("avg(survived) AS survival_rate"),
        expr("avg(age) AS mean_age"),
    )
