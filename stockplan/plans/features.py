"""Sales-model jobs: ordered split, training rows, calendar parts, correlations, metrics,
and feature-record validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions import is_promo_month, nan_to_null
from stockplan.operators import features as feats
from stockplan.operators import metrics, validation
from stockplan.operators.common import months_from
from stockplan.plans import params as P
from stockplan.plans.demand import FORECAST_CTE, forecast_load
from stockplan.plans.sql_common import nan_null
from stockplan.session import job_path
from stockplan.sources.tables import read_table
from stockplan.sources.writers import write_table

SPLIT_ORDER = (
    "date", "country", "sku", "asin", "loaded_at", "units_ordered", "price", "market_cap", "ads_cpc", "acos",
    "category",
)
LISTING_COLUMNS = (
    "sku", "asin", "country", "date", "category", "units_ordered", "price", "market_cap", "ads_cpc", "acos",
    "loaded_at",
)
CORRELATION_FEATURES = ("sales", "price", "market_cap", "year", "month", "day")


def ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Listing days labelled train (first 70 percent in a fixed order) or test."""
    rows = read_table(spark, folder, "listing_days").select(*LISTING_COLUMNS)
    return feats.ordered_split(rows, SPLIT_ORDER, P.TRAIN_FRACTION)


def training_set_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test rows of one category with calendar features, unused columns dropped."""
    rows = ordered_split(spark, folder).where(F.col("category") == F.lit(P.TRAINING_CATEGORY))
    return feats.with_calendar(rows, "date", abbr=False).select(
        "split", "sku", "asin", "country", "category", F.col("units_ordered").alias("sales"), "price",
        "market_cap", "year", "month", "day",
    )


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of each distinct listing date."""
    dates = read_table(spark, folder, "listing_days").select("date").distinct()
    return feats.with_calendar(dates, "date")


def promo_month_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing day with a flag that is 1 in the listing's promotion months."""
    days = read_table(spark, folder, "listing_days")
    lists = read_table(spark, folder, "listing_promos").select("asin", "country", "promo_months").distinct()
    return days.join(lists, ["asin", "country"], "left").select(
        "sku", "asin", "country", "date", "units_ordered", "promo_months",
        is_promo_month(F.col("date"), F.col("promo_months")).alias("promo"),
    )


def promo_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """How many times as much each listing sells on a day in its promotion months as on others."""
    flagged = promo_month_flag(spark, folder)
    means = flagged.groupBy("asin", "country").agg(
        F.avg(F.when(F.col("promo") == 1, F.col("units_ordered"))).alias("promo_units"),
        F.avg(F.when(F.col("promo") == 0, F.col("units_ordered"))).alias("other_units"),
    )
    return means.where("promo_units IS NOT NULL AND other_units IS NOT NULL").withColumn(
        "uplift", F.try_divide("promo_units", "other_units")
    )


def category_best_row(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's best-selling listing day."""
    rows = read_table(spark, folder, "listing_days").where(
        F.col("category").isNotNull() & F.col("units_ordered").isNotNull()
    )
    return feats.best_row_per_key(
        rows, "category", "units_ordered", ["date", "sku", "asin", "country"],
        ["category", "sku", "asin", "country", "date", "units_ordered"],
    ).select("category", "sku", "asin", "country", "date", "units_ordered")


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations between the training features, ordered by correlation with sales."""
    train = training_set_split(spark, folder).where(F.col("split") == "train")
    return feats.correlations(train, list(CORRELATION_FEATURES), "sales")


def forecast_rmspe(spark: SparkSession, folder: str) -> DataFrame:
    """RMSPE of each model's unit forecasts."""
    scores = read_table(spark, folder, "backtest_scores").where(F.col("scale") == "units")
    return metrics.rmspe(scores, "y", "yhat", ["model"]).select("model", "n", "rmspe")


def forecast_rmspe_log(spark: SparkSession, folder: str) -> DataFrame:
    """RMSPE of log-scale model outputs, turned back into units."""
    scores = read_table(spark, folder, "backtest_scores").where(F.col("scale") == "log1p")
    return metrics.rmspe_log(scores, "y", "yhat", ["model"]).select("model", "n", "rmspe")


def forecast_accuracy_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated forecast scored against actual monthly units per SKU and site."""
    forecast = forecast_load(spark, folder).where(F.col("site").isin(*P.SALES_COUNTRIES))
    months = months_from(P.HORIZON_START, P.HORIZON_MONTHS + 1)
    actual = (
        read_table(spark, folder, "listing_days")
        .where((F.col("date") >= F.lit(months[0])) & (F.col("date") < F.lit(months[-1])))
        .groupBy(F.col("sku"), F.col("country").alias("site"), F.trunc("date", "month").alias("month"))
        .agg(F.sum("units_ordered").alias("units"))
    )
    scored = forecast.join(actual, ["sku", "site", "month"], "left").select(
        "month", F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("y"), F.col("qty").alias("yhat")
    )
    return scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("y").alias("actual"),
        F.sum("yhat").alias("forecast"),
        metrics.rmspe_column("y", "yhat").alias("rmspe"),
    )


def feature_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_records")


def feature_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Feature records checked against their declared ranges; invalid ones quarantined."""
    checked = validation.check_ranges(feature_records(spark, folder), P.FEATURE_RANGES, keep=["record_id"])
    write_table(checked.where(~F.col("valid")), job_path(spark, "quarantine", "feature_records", folder))
    return checked


def category_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's category one-hot encoded into cat_1 and cat_2."""
    records = feature_records(spark, folder).withColumns(
        {"dog": nan_to_null(F.col("dog")), "bird": nan_to_null(F.col("bird"))}
    )
    encoded = validation.one_hot(records, "category", P.FEATURE_CATEGORIES, "cat", "_")
    return encoded.select("record_id", "cat_1", "cat_2", "dog", "bird", "error")


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's validated features packed in declared order."""
    encoded = category_one_hot(spark, folder)
    ranges = {name: (low, high) for name, low, high in P.FEATURE_RANGES}
    out_of_range = ~F.col("dog").between(*ranges["dog"]) | ~F.col("bird").between(*ranges["bird"])
    error = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("dog").isNull() | F.col("bird").isNull(), F.lit("null feature"))
        .when(out_of_range, F.lit("out of range"))
    )
    checked = encoded.withColumn("error", error)
    vector = validation.feature_vector(checked, ["cat_1", "cat_2", "dog", "bird"])
    return checked.select("record_id", F.when(F.col("error").isNull(), vector).alias("features"), "error")


# Reference SQL (DuckDB).

PROMO_MONTH_FLAG_SQL = """
SELECT l.sku, l.asin, l.country, l.date, l.units_ordered, p.promo_months,
       CASE WHEN strpos(',' || replace(lower(p.promo_months), ' ', '') || ',', ',' || lower(strftime(l.date, '%b')) || ',') > 0
            THEN 1 ELSE 0 END AS promo
FROM listing_days l
LEFT JOIN (SELECT DISTINCT asin, country, promo_months FROM listing_promos) p ON p.asin = l.asin AND p.country = l.country
"""

PROMO_UPLIFT_SQL = f"""
WITH flagged AS ({PROMO_MONTH_FLAG_SQL}),
means AS (
  SELECT asin, country, avg(units_ordered) FILTER (WHERE promo = 1) AS promo_units,
         avg(units_ordered) FILTER (WHERE promo = 0) AS other_units
  FROM flagged GROUP BY asin, country)
SELECT *, promo_units / nullif(other_units, 0) AS uplift FROM means
WHERE promo_units IS NOT NULL AND other_units IS NOT NULL
"""

_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in SPLIT_ORDER)
SPLIT_CTE = f"""
ranked AS (
  SELECT {', '.join(LISTING_COLUMNS)}, row_number() OVER (ORDER BY {_ORDER_SQL}) AS rn, count(*) OVER () AS n
  FROM listing_days),
split_rows AS (
  SELECT {', '.join(LISTING_COLUMNS)},
         CASE WHEN rn <= floor(n * CAST({P.TRAIN_FRACTION} AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
  FROM ranked)"""

ORDERED_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT * FROM split_rows"

TRAINING_CTE = f"""{SPLIT_CTE},
training AS (
  SELECT split, sku, asin, country, category, units_ordered AS sales, price, market_cap,
         year(date) AS year, month(date) AS month, day(date) AS day
  FROM split_rows WHERE category = '{P.TRAINING_CATEGORY}')"""

TRAINING_SET_SPLIT_SQL = f"WITH {TRAINING_CTE} SELECT * FROM training"

CALENDAR_FEATURES_SQL = """
SELECT date, year(date) AS year, month(date) AS month, day(date) AS day, strftime(date, '%b') AS month_abbr
FROM (SELECT DISTINCT date FROM listing_days)
"""

CATEGORY_BEST_ROW_SQL = """
SELECT category, sku, asin, country, date, units_ordered FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY units_ordered DESC, date, sku, asin, country) AS rn
  FROM listing_days WHERE category IS NOT NULL AND units_ordered IS NOT NULL)
WHERE rn = 1
"""


def _corr_sql(a: str, b: str) -> str:
    x, y = nan_null(f"CAST({a} AS DOUBLE)"), nan_null(f"CAST({b} AS DOUBLE)")
    return f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"


_PAIRS = [(i, a, j, b) for i, a in enumerate(CORRELATION_FEATURES) for j, b in enumerate(CORRELATION_FEATURES)]
FEATURE_CORRELATIONS_SQL = f"""
WITH {TRAINING_CTE},
train AS (SELECT * FROM training WHERE split = 'train'),
pairs AS (
  {' UNION ALL '.join(
      f"SELECT '{a}' AS a, '{b}' AS b, {i} AS a_pos, {j} AS b_pos, (SELECT {_corr_sql(a, b)} FROM train) AS r"
      for i, a, j, b in _PAIRS)}),
by_target AS (SELECT a, r AS by_sales FROM pairs WHERE b = 'sales')
SELECT p.a, p.b, p.r FROM pairs p JOIN by_target USING (a)
ORDER BY by_sales DESC NULLS LAST, b_pos, a_pos
"""

FORECAST_RMSPE_SQL = """
SELECT model, count(*) AS n,
       sqrt(avg(CASE WHEN y = 0 THEN 0 ELSE 1 / (y * y) END * (y - yhat) * (y - yhat))) AS rmspe
FROM backtest_scores WHERE scale = 'units' AND y IS NOT NULL AND yhat IS NOT NULL GROUP BY model
"""

FORECAST_RMSPE_LOG_SQL = """
SELECT model, count(*) AS n,
       sqrt(avg(CASE WHEN y = 0 THEN 0 ELSE 1 / (y * y) END * (y - yhat) * (y - yhat))) AS rmspe
FROM (SELECT model, exp(y) - 1 AS y, exp(yhat) - 1 AS yhat FROM backtest_scores
      WHERE scale = 'log1p' AND y IS NOT NULL AND yhat IS NOT NULL)
GROUP BY model
"""

FORECAST_ACCURACY_VS_SALES_SQL = f"""
WITH {FORECAST_CTE},
actual AS (
  SELECT sku, country, CAST(date_trunc('month', date) AS DATE) AS month, sum(units_ordered) AS units
  FROM listing_days GROUP BY ALL),
scored AS (
  SELECT f.month, CAST(coalesce(a.units, 0) AS BIGINT) AS y, f.qty AS yhat
  FROM forecast f LEFT JOIN actual a ON a.sku = f.sku AND a.country = f.site AND a.month = f.month
  WHERE f.site IN ({', '.join(f"'{c}'" for c in P.SALES_COUNTRIES)}))
SELECT month, count(*) AS n, CAST(sum(y) AS BIGINT) AS actual, CAST(sum(yhat) AS BIGINT) AS forecast,
       sqrt(avg(CASE WHEN y = 0 THEN 0 ELSE 1 / (y * y) END * (y - yhat) * (y - yhat))) AS rmspe
FROM scored GROUP BY month
"""

_RANGE_FLAGS = ", ".join(
    f"CASE WHEN {nan_null(n)} NOT BETWEEN {lo} AND {hi} THEN '{n}' END" for n, lo, hi in P.FEATURE_RANGES
)
FEATURE_RANGE_CHECK_SQL = f"""
SELECT record_id, errors, len(errors) = 0 AS valid
FROM (SELECT record_id, list_filter([{_RANGE_FLAGS}], lambda x: x IS NOT NULL) AS errors FROM feature_records)
"""

ONE_HOT_CTE = f"""
one_hot AS (
  SELECT record_id,
         CASE category WHEN '1' THEN 1 WHEN '2' THEN 0 END AS cat_1,
         CASE category WHEN '1' THEN 0 WHEN '2' THEN 1 END AS cat_2,
         {nan_null('dog')} AS dog, {nan_null('bird')} AS bird,
         CASE WHEN category IS NULL OR category NOT IN ('1', '2') THEN 'unknown category' END AS error
  FROM feature_records)"""

CATEGORY_ONE_HOT_SQL = f"WITH {ONE_HOT_CTE} SELECT * FROM one_hot"

FEATURE_VECTORS_SQL = f"""
WITH {ONE_HOT_CTE},
checked AS (
  SELECT record_id, cat_1, cat_2, dog, bird,
         CASE WHEN error IS NOT NULL THEN error
              WHEN dog IS NULL OR bird IS NULL THEN 'null feature'
              WHEN dog NOT BETWEEN 0.5 AND 11.5 OR bird NOT BETWEEN -1.27 AND 17.33 THEN 'out of range' END AS error
  FROM one_hot)
SELECT record_id,
       CASE WHEN error IS NULL THEN [CAST(cat_1 AS DOUBLE), CAST(cat_2 AS DOUBLE), dog, bird] END AS features,
       error
FROM checked
"""


def sales_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree regressor of units ordered, fitted on the train split of the listing days
    and scored by percentage error on both splits."""
    from stockplan.operators.model import fit_and_score

    return fit_and_score(ordered_split(spark, folder))


def seasonal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Last year's sales as this year's forecast, scored: the baseline any sales model must beat."""
    return metrics.seasonal_backtest(read_table(spark, folder, "listing_days"), P.BACKTEST_YEAR)


SEASONAL_BACKTEST_SQL = f"""
WITH monthly AS (
  SELECT sku, country, CAST(date_trunc('month', date) AS DATE) AS month, coalesce(sum(units_ordered), 0) AS units
  FROM listing_days GROUP BY ALL),
actual AS (SELECT * FROM monthly WHERE year(month) = {P.BACKTEST_YEAR}),
forecast AS (
  SELECT sku, country, CAST(month + INTERVAL 1 YEAR AS DATE) AS month, units
  FROM monthly WHERE year(month) = {P.BACKTEST_YEAR} - 1),
pairs AS (
  SELECT coalesce(a.country, f.country) AS country, coalesce(a.month, f.month) AS month,
         coalesce(a.units, 0) AS y, coalesce(f.units, 0) AS yhat
  FROM actual a FULL JOIN forecast f
    ON a.sku IS NOT DISTINCT FROM f.sku AND a.country IS NOT DISTINCT FROM f.country AND a.month = f.month)
SELECT country, month, count(*) AS n, CAST(sum(y) AS BIGINT) AS actual, CAST(sum(yhat) AS BIGINT) AS forecast,
       sqrt(avg(CASE WHEN y = 0 THEN 0 ELSE ((y - yhat) / y) ** 2 END)) AS rmspe
FROM pairs GROUP BY country, month
"""
