"""Population report jobs over the ``zip_codes`` table.

Each ``*_report``-style function takes a SparkSession and the folder holding the
tables and returns the report DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their own names; the tests
run them on DuckDB to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import population as pop
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table


def zip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zip_codes")


def populous_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most populous ZIP codes above the population threshold."""
    return pop.populous_zips(zip_table(spark, data_dir))


def state_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the largest total population."""
    return pop.state_population(zip_table(spark, data_dir))


def state_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state's population-weighted centre, for placing the population reports on a map."""
    return pop.state_centroids(zip_table(spark, data_dir))


def state_city_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """One state's ten most populous cities with their ZIP counts."""
    return pop.state_city_population(zip_table(spark, data_dir), state="CA")


def city_population_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities nationwide by population, answered by SQL over a named view."""
    return pop.city_population_sql(zip_table(spark, data_dir))


def zips_sorted_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ZIP records in one global order by population, largest first."""
    return pop.zips_sorted_by_population(zip_table(spark, data_dir))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state's ten most populous cities, ranked within the state."""
    return pop.top_cities_per_state(zip_table(spark, data_dir))


def city_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names used in more than one state."""
    return pop.city_namesakes(zip_table(spark, data_dir))


def zip_predicate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP records passing membership, prefix, substring, pattern, null and range tests."""
    return pop.zip_predicate_filter(zip_table(spark, data_dir))


POPULOUS_ZIPS_SQL = """
SELECT state, city, _id AS zip, pop FROM zip_codes
WHERE pop > 40000 ORDER BY pop DESC, _id LIMIT 10
"""

STATE_POPULATION_SQL = """
SELECT state, CAST(SUM(pop) AS BIGINT) AS population FROM zip_codes
GROUP BY state ORDER BY population DESC NULLS LAST, state ASC NULLS FIRST LIMIT 10
"""

# weight: a positive population and a location of two coordinates
STATE_CENTROIDS_SQL = """
WITH z AS (
  SELECT state, _id, pop, loc[1] AS lon, loc[2] AS lat,
         CASE WHEN pop > 0 AND len(loc) = 2 AND loc[1] IS NOT NULL AND loc[2] IS NOT NULL
              THEN pop END AS w
  FROM zip_codes WHERE state IS NOT NULL)
SELECT state, COUNT(_id) AS num_zips, CAST(SUM(pop) AS BIGINT) AS population,
       SUM(w * lon) / SUM(w) AS lon, SUM(w * lat) / SUM(w) AS lat
FROM z GROUP BY state
"""

CA_CITY_POPULATION_SQL = """
SELECT city, COUNT(_id) AS num_zips, CAST(SUM(pop) AS BIGINT) AS population
FROM zip_codes WHERE state = 'CA'
GROUP BY city ORDER BY population DESC NULLS LAST, city ASC NULLS FIRST LIMIT 10
"""

CITY_POPULATION_SQL = """
SELECT city, COUNT(_id) AS num_zips, CAST(SUM(pop) AS BIGINT) AS population
FROM zip_codes
GROUP BY city ORDER BY population DESC NULLS LAST, city ASC NULLS FIRST LIMIT 10
"""

ZIPS_BY_POPULATION_SQL = """
SELECT _id AS zip, state, city, pop FROM zip_codes
ORDER BY pop DESC NULLS LAST, _id
"""

TOP_CITIES_PER_STATE_SQL = """
SELECT state, CAST(rank AS INTEGER) AS rank, city, num_zips, population FROM (
  SELECT state, city, COUNT(_id) AS num_zips, CAST(SUM(pop) AS BIGINT) AS population,
         ROW_NUMBER() OVER (PARTITION BY state
                            ORDER BY SUM(pop) DESC NULLS LAST, city ASC NULLS FIRST) AS rank
  FROM zip_codes WHERE state IS NOT NULL GROUP BY state, city)
WHERE rank <= 10
"""

CITY_NAMESAKES_SQL = """
SELECT city, COUNT(DISTINCT state) AS num_states, COUNT(*) AS num_zips,
       CAST(SUM(pop) AS BIGINT) AS population
FROM zip_codes WHERE city IS NOT NULL
GROUP BY city HAVING COUNT(DISTINCT state) >= 2
"""

ZIP_PREDICATE_FILTER_SQL = """
SELECT _id AS zip, state, city, pop FROM zip_codes
WHERE state IN ('CA', 'NY', 'TX') AND city IS NOT NULL
  AND (city LIKE 'S%' OR city LIKE '%AN%' OR regexp_full_match(city, '[B-D][A-Z ]*R'))
  AND pop BETWEEN 1000 AND 50000
"""


def zip_pop_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, approximate median and 90th percentile of ZIP population."""
    return pop.pop_quantiles(zip_table(spark, data_dir))


def state_distinct_cities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the estimated number of distinct city names."""
    return pop.distinct_cities(zip_table(spark, data_dir))


def population_within_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ZIP code, the ZIP codes and the population within 50 km."""
    return pop.population_within_reach(zip_table(spark, data_dir))


POPULATION_WITHIN_REACH_SQL = """
WITH places AS (
  SELECT _id, pop, radians(loc[1]) AS a, radians(loc[2]) AS b FROM zip_codes
  WHERE len(loc) = 2 AND NOT isnan(loc[1]) AND NOT isnan(loc[2])
    AND loc[1] BETWEEN -180 AND 180 AND loc[2] BETWEEN -90 AND 90),
near AS (
  SELECT p._id, COUNT(*) AS n_zips, CAST(SUM(q.pop) AS BIGINT) AS population FROM places p JOIN places q
    ON 2 * 6371 * asin(sqrt(least(1, pow(sin((q.b - p.b) / 2), 2)
                                     + cos(p.b) * cos(q.b) * pow(sin((q.a - p.a) / 2), 2)))) <= 50
  GROUP BY p._id)
SELECT z._id AS zip, n_zips, population FROM zip_codes z LEFT JOIN near USING (_id)
"""


def load_zip_records(spark: SparkSession, path: str) -> DataFrame:
    """ZIP records from JSON lines under an inferred schema, ``_id`` renamed to ``zip``.

    Inference reads the data once more; it is what the records promise nothing
    else about. ``zip`` stays text (a JSON string keeps its leading zeros).
    """
    from quarry.sources.files import read_json_lines
    records = read_json_lines(spark, path)
    return pop.rename_zip(records).select("zip", "city", "loc", "pop", "state")


def zip_reports(zips_df: DataFrame, state: str = "CA", min_pop: int = 40000, k: int = 10,
                show: bool = False) -> DataFrame:
    """The four stacked top-k reports; with ``show`` also prints the language table and each report.

    When printing, the report rows are computed once and checkpointed into the
    session's checkpoint folder, and each printed report is read from them, so
    the records are not scanned again per report.
    """
    rows = pop.report_rows(zips_df, state, min_pop, k)
    if not show:
        return rows
    spark = zips_df.sparkSession
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint()
    pop.language_shares(spark).show()
    for name, cols in pop.REPORT_COLUMNS.items():
        (rows.where(F.col("report") == F.lit(name)).orderBy("rank")
         .select(*cols).show(k, truncate=False))
    return rows


def population_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and ZIP codes by state, ZIP prefix and city with every subtotal."""
    return pop.population_subtotals(read_table(spark, data_dir, "zip_codes"))


POPULATION_SUBTOTALS_SQL = """
SELECT GROUPING(state) = 0 AS by_state, GROUPING(zip_prefix) = 0 AS by_prefix, GROUPING(city) = 0 AS by_city,
       state, zip_prefix, city, COUNT(*) AS num_zips, CAST(SUM(pop) AS BIGINT) AS population
FROM (SELECT state, substr(_id, 1, 3) AS zip_prefix, city, pop FROM zip_codes) GROUP BY CUBE (state, zip_prefix, city)
"""


def urban_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The urban area of each ZIP code in one, with the people who live there."""
    return pop.urban_areas(read_table(spark, data_dir, "zip_codes"))


# dense: 50,000 people within 10 km; areas grow from one dense record to the next
URBAN_AREAS_SQL = """
WITH RECURSIVE places AS (
  SELECT _id, COALESCE(pop, 0) AS pop, radians(loc[1]) AS a, radians(loc[2]) AS b FROM zip_codes
  WHERE len(loc) = 2 AND NOT isnan(loc[1]) AND NOT isnan(loc[2])
    AND loc[1] BETWEEN -180 AND 180 AND loc[2] BETWEEN -90 AND 90),
near AS (
  SELECT * FROM (
    SELECT p._id AS zip, q._id AS other, q.pop, 2 * 6371 * asin(sqrt(least(1, pow(sin((q.b - p.b) / 2), 2)
           + cos(p.b) * cos(q.b) * pow(sin((q.a - p.a) / 2), 2)))) AS km
    FROM places p, places q) WHERE km <= 10),
dense AS (SELECT zip FROM near GROUP BY zip HAVING SUM(pop) >= 50000),
reached AS (
  SELECT zip, zip AS other FROM dense
  UNION
  SELECT r.zip, n.other FROM reached r JOIN near n ON n.zip = r.other JOIN dense d ON d.zip = n.other),
named AS (SELECT zip, MIN(other) AS area FROM reached GROUP BY zip),
members AS (
  SELECT n.zip, arg_min(area, (km, n.other)) AS area FROM near n JOIN named ON named.zip = n.other GROUP BY n.zip)
SELECT m.zip, area, CAST(SUM(pop) OVER (PARTITION BY area) AS BIGINT) AS area_population
FROM members m JOIN places ON _id = m.zip
"""
