"""Reference DuckDB SQL for the passenger queries, run against views named after the input tables."""

from gridlark.plans import sql_parts

_PASSENGERS_CTE = r"""
WITH everyone AS (
    SELECT true AS labelled, * FROM passengers_labelled
    UNION ALL BY NAME SELECT false AS labelled, * FROM passengers_unlabelled),
featured AS (
    SELECT *,
           CASE WHEN word IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir', 'Jonkheer', 'Dona')
                THEN 'Rare' WHEN word IN ('Mlle', 'Ms') THEN 'Miss' WHEN word = 'Mme' THEN 'Mrs'
                ELSE nullif(word, '') END AS title,
           CASE WHEN cabin <> '' THEN substr(cabin, 1, 1) ELSE 'U' END AS deck,
           (family_size = 1)::INTEGER AS is_alone,
           CASE WHEN isfinite(fare) THEN fare / family_size END AS fare_per_person
    FROM (SELECT *, regexp_extract(full_name, ' ([A-Za-z]+)\.', 1) AS word, sibsp + parch + 1 AS family_size
          FROM everyone))"""

CSV_LOAD = sql_parts.csv_load(
    "passenger_csv_lines",
    {
        "passenger_id": ("PassengerId", "BIGINT"),
        "survived": ("Survived", "INTEGER"),
        "pclass": ("Pclass", "INTEGER"),
        "full_name": ("Name", "VARCHAR"),
        "sex": ("Sex", "VARCHAR"),
        "age": ("Age", "DOUBLE"),
        "sibsp": ("SibSp", "BIGINT"),
        "parch": ("Parch", "BIGINT"),
        "fare": ("Fare", "DOUBLE"),
        "cabin": ("Cabin", "VARCHAR"),
        "embarked": ("Embarked", "VARCHAR"),
    },
    by_header=True,
)

CSV_SCHEMAS = f"""
WITH {sql_parts.csv_fields("passenger_csv_lines")},
named AS (
    SELECT file_id, len(names) AS width, unnest(range(1, len(names) + 1)) AS column_no, unnest(names) AS column_name
    FROM headers),
cells AS (
    SELECT named.file_id, column_no, column_name, line_id, fields[column_no] AS cell
    FROM named LEFT JOIN records ON named.file_id = records.file_id AND width = len(fields))
SELECT file_id, column_no::INTEGER AS column_no, column_name,
       CASE WHEN count(line_id) > 0 AND count({sql_parts.strict_cast("cell", "BIGINT")}) = count(line_id) THEN 'bigint'
            WHEN count({sql_parts.strict_cast("cell", "DOUBLE")}) = count(cell) THEN 'double' ELSE 'string' END
           AS inferred_type,
       count(line_id) AS records, count(cell) AS non_null
FROM cells GROUP BY file_id, column_no, column_name"""

CSV_EXPORT = f"""{_PASSENGERS_CTE}
SELECT labelled, passenger_id, survived, pclass, nullif(full_name, '') AS full_name, nullif(sex, '') AS sex,
       CASE WHEN isfinite(age) THEN age END AS age, sibsp, parch, CASE WHEN isfinite(fare) THEN fare END AS fare,
       nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked
FROM everyone"""

COLUMN_PROFILE = _PASSENGERS_CTE + sql_parts.column_profile(
    "everyone",
    {
        "passenger_id": "bigint",
        "survived": "int",
        "pclass": "int",
        "full_name": "string",
        "sex": "string",
        "age": "double",
        "sibsp": "bigint",
        "parch": "bigint",
        "fare": "double",
        "cabin": "string",
        "embarked": "string",
    },
)

DERIVED_FEATURES = f"""{_PASSENGERS_CTE}
SELECT labelled, passenger_id, title, deck, family_size, is_alone, fare_per_person FROM featured"""

CATEGORY_COUNTS = f"""{_PASSENGERS_CTE}
SELECT feature, category, count(*) AS passengers, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category)::INTEGER AS rank_no
FROM (SELECT unnest(['title', 'deck', 'is_alone']) AS feature, unnest([title, deck, is_alone::VARCHAR]) AS category
      FROM featured)
WHERE category IS NOT NULL GROUP BY feature, category"""

FAMILY_STATISTICS = _PASSENGERS_CTE + sql_parts.summary_statistics(
    "featured", ["family_size", "fare_per_person"], {"q1": 0.25, "q2": 0.5, "q3": 0.75}
)

_FARE_FENCES_CTE = f"""{_PASSENGERS_CTE},
fenced AS (
    SELECT *, q1 - 1.5e0 * (q3 - q1) AS low_fence, q3 + 1.5e0 * (q3 - q1) AS high_fence
    FROM (SELECT passenger_id, pclass, survived, fare_per_person, quantile_cont(fare_per_person, 0.25e0) OVER box AS q1,
                 quantile_cont(fare_per_person, 0.5e0) OVER box AS q2,
                 quantile_cont(fare_per_person, 0.75e0) OVER box AS q3
          FROM featured WHERE labelled AND fare_per_person IS NOT NULL
          WINDOW box AS (PARTITION BY pclass, survived)))"""

FARE_BOXES = f"""{_FARE_FENCES_CTE}
SELECT pclass, survived, count(*) AS n, q1, q2, q3,
       least(min(fare_per_person) FILTER (fare_per_person >= low_fence), q1) AS whisker_low,
       greatest(max(fare_per_person) FILTER (fare_per_person <= high_fence), q3) AS whisker_high,
       count(*) FILTER (fare_per_person NOT BETWEEN low_fence AND high_fence) AS outliers
FROM fenced GROUP BY pclass, survived, q1, q2, q3"""

FARE_OUTLIERS = f"""{_FARE_FENCES_CTE}
SELECT passenger_id, pclass, survived, fare_per_person, if(fare_per_person < low_fence, 'low', 'high') AS side,
       if(fare_per_person < low_fence, low_fence, high_fence) AS fence
FROM fenced WHERE fare_per_person NOT BETWEEN low_fence AND high_fence"""

FILLED_PORTS = f"""{_PASSENGERS_CTE},
usual AS (SELECT embarked FROM everyone WHERE embarked IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT labelled, passenger_id, coalesce(everyone.embarked, (FROM usual)) AS embarked,
       everyone.embarked IS NULL AND EXISTS (FROM usual) AS imputed
FROM everyone"""

FILLED_FARES = f"""{_PASSENGERS_CTE}
SELECT labelled, passenger_id, pclass, class_median, coalesce(known, class_median) AS fare,
       known IS NULL AND class_median IS NOT NULL AS imputed
FROM (SELECT *, median(known) OVER (PARTITION BY pclass) AS class_median
      FROM (SELECT *, CASE WHEN isfinite(fare) THEN fare END AS known FROM everyone))"""

PORT_DUMMIES = f"""{_PASSENGERS_CTE}
SELECT labelled, passenger_id, 'Emb_' || port AS dummy, (embarked IS NOT DISTINCT FROM port)::INTEGER AS flag
FROM everyone, (SELECT DISTINCT embarked AS port FROM everyone WHERE embarked IS NOT NULL)"""


def _auc_sql(scores_table: str) -> str:
    """Build a subquery for the class counts and rank-sum ROC AUC of a table with ``survived`` and ``score``."""
    return f"""(
    SELECT count(*) FILTER (survived = 1) AS positives, count(*) FILTER (survived = 0) AS negatives,
           (sum(mid_rank * survived) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT survived, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS mid_rank
          FROM {scores_table} WHERE isfinite(score)))"""


BASELINE_METRICS = f"""
WITH scores AS (SELECT survived, avg(survived) OVER (PARTITION BY sex, pclass) AS score FROM passengers_labelled)
SELECT *, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score, (SELECT auc FROM {_auc_sql("scores")}) AS auc
FROM (SELECT count(*) FILTER (survived = 1 AND score > 0.5) AS tp,
             count(*) FILTER (survived = 0 AND score > 0.5) AS fp,
             count(*) FILTER (survived = 1 AND score <= 0.5) AS fn,
             count(*) FILTER (survived = 0 AND score <= 0.5) AS tn
      FROM scores)"""

FEATURE_AUC = _PASSENGERS_CTE + " UNION ALL ".join(
    f" SELECT '{name}' AS feature, * FROM "
    + _auc_sql(
        f"(SELECT survived, {name}::DOUBLE AS score FROM featured WHERE labelled)"
    )
    for name in ("age", "sibsp", "parch", "fare", "family_size", "fare_per_person")
)
