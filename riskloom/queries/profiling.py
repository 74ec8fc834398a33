"""Data profiling queries for the transaction tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import table_jobs
from riskloom.plans.reports import gaps_by_source
from riskloom.profiling import tables
from riskloom.profiling.distributions import Profile
from riskloom.profiling.sketches import (
    approximate_distinct_counts,
    approximate_quantiles,
)
from riskloom.queries._tables import (
    BASE_CTES,
    format_per_column,
    quantile,
    read_test,
    read_train,
)
from riskloom.schema import (
    CATEGORICAL,
    FEATURES,
    IDENTIFIERS,
    LABEL,
    LABELLED_TRANSACTION_SCHEMA,
    NUMERIC,
    TRANSACTION_SCHEMA,
)
from riskloom.sources.outputs import Output

# Percentiles for the clip bounds, the quartiles and the median.
SUMMARY_PERCENTS = (1, 25, 50, 75, 99)

# The `measured` CTE holds the values of the non-binary numeric features.
_NON_BINARY_CTES = f"""{BASE_CTES},
measured AS (FROM cells WHERE feature IN (SELECT feature FROM cells WHERE x NOT IN (0, 1)))"""

_COLUMN_COUNTS_SQL = format_per_column(
    """SELECT '{c}' AS column_name, count({c}) AS n_present, count(*) - count({c}) AS n_missing,
              count(DISTINCT {c}) AS n_distinct FROM train""",
    LABELLED_TRANSACTION_SCHEMA.names,
    " UNION ALL ",
)


def _build_train_profile(spark: SparkSession, data_dir: str) -> Profile:
    return Profile(read_train(spark, data_dir), IDENTIFIERS, LABEL)


def profile_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all profiling reports, and return each column's role, counts and summary statistics."""
    return table_jobs.profile(read_train(spark, data_dir), Output(spark, output))


COLUMN_PROFILE_SQL = f"""{_NON_BINARY_CTES},
figures AS (
    SELECT feature AS column_name, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM measured GROUP BY ALL)
SELECT column_name,
       CASE WHEN column_name IN {IDENTIFIERS} THEN 'identifier' WHEN column_name IN {CATEGORICAL} THEN 'categorical'
            WHEN mean IS NULL THEN 'binary' ELSE 'numeric' END AS column_role,
       * EXCLUDE (column_name)
FROM ({_COLUMN_COUNTS_SQL}) LEFT JOIN figures USING (column_name)"""


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table's size and each column's type and non-null count, in a single scan."""
    return tables.overview(read_train(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's exact distinct count, to help identify key, categorical and binary columns."""
    return tables.count_distinct_values(read_train(spark, data_dir))


DISTINCT_COUNTS_SQL = f"{BASE_CTES} {_COLUMN_COUNTS_SQL}"


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to within about 1%, without shuffling the values."""
    return approximate_distinct_counts(read_train(spark, data_dir))


def quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's clip bounds, quartiles and median in a single scan, within 0.1% rank error."""
    return approximate_quantiles(read_train(spark, data_dir), NUMERIC, SUMMARY_PERCENTS)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns with missing values by descending count, with per-table totals of missing cells and incomplete rows."""
    return gaps_by_source(read_train(spark, data_dir), read_test(spark, data_dir))


MISSING_VALUES_SQL = f"""{BASE_CTES},
totals AS (
    SELECT source, count(*) AS n_rows, count(*) FILTER ({format_per_column("{c} IS NULL", FEATURES, " OR ")}) AS incomplete_rows,
           {format_per_column("count(*) - count({c}) AS {c}", TRANSACTION_SCHEMA.names)}
    FROM both_tables GROUP BY source)
SELECT source, column_name, n_missing, round(100 * n_missing / n_rows, 2) AS pct_missing,
       row_number() OVER (PARTITION BY source ORDER BY n_missing DESC, column_name)::INT AS missing_rank,
       sum(n_missing) OVER (PARTITION BY source)::BIGINT AS missing_cells, incomplete_rows
FROM totals UNPIVOT (n_missing FOR column_name IN ({format_per_column("{c}", TRANSACTION_SCHEMA.names)})) WHERE n_missing > 0"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's exact quartiles, whiskers and outlier count, ranked by outlier count."""
    return _build_train_profile(spark, data_dir).boxes()


def box_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per class, to show which features separate fraud from legitimate transactions."""
    return _build_train_profile(spark, data_dir).boxes_by_label()


def _box_stats_ctes(keys: str) -> str:
    return f"""{_NON_BINARY_CTES},
quartiles AS (
    SELECT *, {quantile("xs", 1, 4)} AS p25, {quantile("xs", 2, 4)} AS p50, {quantile("xs", 3, 4)} AS p75
    FROM (SELECT {keys}, list(x ORDER BY x) AS xs FROM measured GROUP BY ALL)),
boxes AS (
    SELECT {keys}, len(xs) AS n_values, p25, p50, p75, inside[1] AS whisker_low, inside[-1] AS whisker_high,
           len(xs) - len(inside) AS n_outliers
    FROM (SELECT *, [x FOR x IN xs IF x BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25)] AS inside
          FROM quartiles))"""


BOX_STATS_SQL = f"""{_box_stats_ctes("feature")}
SELECT *, IF(n_outliers > 0, row_number() OVER (ORDER BY n_outliers DESC, feature), NULL)::INT AS outlier_rank
FROM boxes"""

BOX_STATS_BY_LABEL_SQL = f"{_box_stats_ctes('feature, is_fraud')} FROM boxes"


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric features, and rank the ten highest and ten lowest."""
    return _build_train_profile(spark, data_dir).correlations()


CORRELATIONS_SQL = f"""{_NON_BINARY_CTES},
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_pairs,
           nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
    FROM measured a JOIN measured b ON a.id = b.id AND a.feature < b.feature GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY correlation DESC, feature_a, feature_b) AS high,
           row_number() OVER (ORDER BY correlation, feature_a, feature_b) AS low
    FROM pairs)
SELECT * EXCLUDE (high, low),
       {format_per_column("IF({c} <= 10 AND correlation IS NOT NULL, {c}, NULL)::INT AS {c}_rank", ["high", "low"])}
FROM ranked"""


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each numeric feature."""
    return _build_train_profile(spark, data_dir).histograms()


HISTOGRAMS_SQL = f"""{_NON_BINARY_CTES},
spans AS (
    SELECT feature, IF(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low, max(x) + pad AS high
    FROM measured GROUP BY feature),
bins AS (
    SELECT feature, bin_no::INT AS bin_no, low + bin_no * ((high - low) / 50) AS bin_low,
           IF(bin_no = 49, high, low + (bin_no + 1) * ((high - low) / 50)) AS bin_high
    FROM spans, range(50) numbers(bin_no))
SELECT bins.*, count(x) AS n_values
FROM bins LEFT JOIN measured ON bins.feature = measured.feature AND x >= bin_low AND (x < bin_high OR bin_no = 49)
GROUP BY ALL"""


def kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's kernel density estimate at 200 points, without sampling."""
    return _build_train_profile(spark, data_dir).densities()


DENSITIES_SQL = f"""{_NON_BINARY_CTES},
spans AS (
    SELECT feature, min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS h
    FROM measured GROUP BY feature HAVING low < high),
grid AS (
    SELECT feature, point_no::INT AS point_no, low + point_no * (high - low) / 199 AS grid_value, h
    FROM spans, range(200) numbers(point_no))
SELECT feature, point_no, grid_value, avg(exp(-pow((grid_value - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN measured USING (feature) GROUP BY ALL"""


def skewness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's skewness, to identify candidates for a log transform."""
    return _build_train_profile(spark, data_dir).skewness()


SKEWNESS_SQL = f"""{_NON_BINARY_CTES},
skews AS (
    SELECT feature, IF(min(x) < max(x), avg(pow(d, 3)) / pow(avg(d * d), 1.5), NULL) AS skewness
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY feature) AS d FROM measured) GROUP BY feature)
SELECT *,
       CASE WHEN abs(skewness) > 1 THEN 'Highly Skewed' WHEN abs(skewness) > 0.5 THEN 'Moderately Skewed'
            WHEN skewness IS NOT NULL THEN 'Fairly Symmetric' END AS grade,
       CASE WHEN skewness > 0 THEN 'Right (+)' WHEN skewness <= 0 THEN 'Left (-)' END AS direction,
       IF(skewness IS NULL, NULL, row_number() OVER (ORDER BY abs(skewness) DESC, feature))::INT AS skew_rank
FROM skews"""


def class_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the class imbalance and balanced class weights, and write the training rows with their weights."""
    train_df = read_train(spark, data_dir)
    Output(spark, output).table(
        "weighted_rows", tables.with_class_weights(train_df, LABEL)
    )
    return tables.class_balance(train_df, LABEL)


CLASS_BALANCE_SQL = """
SELECT is_fraud, n_rows, n_rows / sum(n_rows) OVER () AS class_share,
       sum(n_rows) OVER () / (2 * n_rows) AS class_weight, max(n_rows) OVER () / min(n_rows) OVER () AS imbalance
FROM (SELECT is_fraud, count(*) AS n_rows FROM txn_train GROUP BY is_fraud)"""


def category_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent levels of each categorical or binary feature, with legitimate and fraud percentages."""
    top_categories_df = _build_train_profile(spark, data_dir).top_categories()
    return top_categories_df.withColumnsRenamed(
        {"pct_negative": "pct_legit", "pct_positive": "pct_fraud"}
    )


CATEGORY_CROSSTAB_SQL = f"""{_NON_BINARY_CTES},
flags AS (SELECT feature, x::INT::VARCHAR, is_fraud FROM cells ANTI JOIN measured USING (feature)),
counts AS (
    SELECT feature, level AS category, count(*) AS n_rows, 100 * avg(is_fraud) AS pct_fraud
    FROM (FROM levels UNION ALL FROM flags) GROUP BY ALL)
SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, category)::INT AS category_rank,
       n_rows, count(*) OVER (PARTITION BY feature) AS n_levels, 100 - pct_fraud AS pct_legit, pct_fraud
FROM counts QUALIFY category_rank <= 10"""
