"""Population reports over ZIP-code records (columns ``_id`` or ``zip``, city, loc, pop, state).

All reports group and rank with built-in aggregates; top-k reports keep ``orderBy``
and ``limit`` adjacent so Spark plans a ``TakeOrderedAndProject`` (per-partition
top-k, then a merge of k rows per partition) rather than a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import connected
from quarry.session import ensure_checkpoint_dir

# The literal table the report job prints first: language and share in percent.
LANGUAGE_SHARES = [("Scala", 35), ("Python", 30), ("R", 15), ("Java", 20)]


def _zip_col(zips: DataFrame) -> str:
    return "zip" if "zip" in zips.columns else "_id"


def rename_zip(zips: DataFrame) -> DataFrame:
    """Rename the document key ``_id`` to ``zip``, keeping the column's position."""
    return zips.withColumnRenamed("_id", "zip")


def populous_zips(zips: DataFrame, min_pop: int = 40000, k: int = 10) -> DataFrame:
    """The ``k`` largest ZIP codes with ``pop`` strictly above ``min_pop``.

    Ties on ``pop`` go to the smaller ZIP code. The filter is a plain column
    comparison, so it is pushed down to the scan.
    """
    z = _zip_col(zips)
    return (zips.where(F.col("pop") > F.lit(min_pop))
            .select("state", "city", F.col(z).alias("zip"), "pop")
            .orderBy(F.desc("pop"), F.asc("zip"))
            .limit(k))


def state_population(zips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the largest summed population; a null state is a group."""
    return (zips.groupBy("state").agg(F.sum("pop").alias("population"))
            .orderBy(F.desc_nulls_last("population"), F.asc_nulls_first("state"))
            .limit(k))


def state_centroids(zips: DataFrame) -> DataFrame:
    """Per state: ZIP records, population, and the population-weighted mean longitude and latitude.

    Only ZIP codes with a positive population and a two-coordinate location
    weigh in; a state where none does gets null coordinates. Records without a
    state are no place on a map and are left out. One aggregation, combined
    map-side, so the shuffle carries one partial row per state per task.
    """
    lon, lat = F.try_element_at("loc", F.lit(1)), F.try_element_at("loc", F.lit(2))
    weight = F.when((F.col("pop") > 0) & (F.size("loc") == 2) & lon.isNotNull() & lat.isNotNull(),
                    F.col("pop"))
    return (zips.where(F.col("state").isNotNull()).groupBy("state")
            .agg(F.count(_zip_col(zips)).alias("num_zips"), F.sum("pop").alias("population"),
                 (F.sum(weight * lon) / F.sum(weight)).alias("lon"),
                 (F.sum(weight * lat) / F.sum(weight)).alias("lat")))


def _city_aggregates(zips: DataFrame) -> list[Column]:
    return [F.count(_zip_col(zips)).alias("num_zips"), F.sum("pop").alias("population")]


def state_city_population(zips: DataFrame, state: str = "CA", k: int = 10) -> DataFrame:
    """One state's ``k`` most populous cities with their number of ZIP records.

    Cities compare exactly as stored (case and spaces matter); ``num_zips`` counts
    non-null ZIP codes, not distinct ones.
    """
    return (zips.where(F.col("state") == F.lit(state))
            .groupBy("city").agg(*_city_aggregates(zips))
            .orderBy(F.desc_nulls_last("population"), F.asc_nulls_first("city"))
            .limit(k))


# Nationwide city report as one SQL query over the view ``zips_table``; namesake
# cities in different states fall into one group because it groups by name alone.
CITY_POPULATION_QUERY = """
SELECT city, COUNT(zip) AS num_zips, SUM(pop) AS population
FROM zips_table
GROUP BY city
ORDER BY population DESC NULLS LAST, city ASC NULLS FIRST
LIMIT {k}
"""


def city_population_sql(zips: DataFrame, k: int = 10, view: str = "zips_table") -> DataFrame:
    """Nationwide city report answered by ``spark.sql`` over a session view of the records."""
    rename_zip(zips).createOrReplaceTempView(view)
    return zips.sparkSession.sql(
        CITY_POPULATION_QUERY.replace("zips_table", view).format(k=int(k)))


def city_population(zips: DataFrame, k: int = 10) -> DataFrame:
    """The nationwide city report through the DataFrame API (same result as the SQL form)."""
    return (zips.groupBy("city").agg(*_city_aggregates(zips))
            .orderBy(F.desc_nulls_last("population"), F.asc_nulls_first("city"))
            .limit(k))


def zips_sorted_by_population(zips: DataFrame) -> DataFrame:
    """Every record in one global order: ``pop`` descending (nulls last), then ZIP code.

    A range-partitioned sort: Spark samples the keys, splits them into ordered
    ranges and sorts each range in its own task, so no single task holds the table.
    """
    z = _zip_col(zips)
    return (zips.select(F.col(z).alias("zip"), "state", "city", "pop")
            .orderBy(F.desc_nulls_last("pop"), F.asc("zip")))


def top_cities_per_state(zips: DataFrame, k: int = 10) -> DataFrame:
    """For every state, its ``k`` most populous cities ranked 1..k.

    Records are first reduced to one row per (state, city) with a partial
    aggregate, so the window only sees city totals.
    """
    cities = (zips.where(F.col("state").isNotNull())
              .groupBy("state", "city").agg(*_city_aggregates(zips)))
    w = Window.partitionBy("state").orderBy(F.desc_nulls_last("population"),
                                            F.asc_nulls_first("city"))
    return (cities.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("state", F.col("rank").cast("int").alias("rank"), "city",
                    "num_zips", "population"))


def city_namesakes(zips: DataFrame) -> DataFrame:
    """City names used in at least two states, with their merged ZIP count and population."""
    return (zips.where(F.col("city").isNotNull())
            .groupBy("city")
            .agg(F.count_distinct("state").alias("num_states"),
                 F.count(F.lit(1)).alias("num_zips"),
                 F.sum("pop").alias("population"))
            .where(F.col("num_states") >= 2))


def zip_predicate_filter(zips: DataFrame, states: Sequence[str] = ("CA", "NY", "TX"),
                         prefix: str = "S", substring: str = "AN",
                         pattern: str = "[B-D][A-Z ]*R",
                         pop_range: tuple[int, int] = (1000, 50000)) -> DataFrame:
    """Records passing membership, null, prefix/substring/pattern and range tests together."""
    z = _zip_col(zips)
    city = F.col("city")
    keep = (F.col("state").isin(list(states))
            & city.isNotNull()
            & (city.startswith(prefix) | city.contains(substring)
               | city.rlike("^(?:" + pattern + ")$"))
            & F.col("pop").between(*pop_range))
    return zips.where(keep).select(F.col(z).alias("zip"), "state", "city", "pop")


def language_shares(spark) -> DataFrame:
    """The literal language table, sorted by share descending."""
    return (spark.createDataFrame(LANGUAGE_SHARES, "language string, percent int")
            .orderBy(F.desc("percent"), F.asc("language")))


def report_rows(zips: DataFrame, state: str = "CA", min_pop: int = 40000, k: int = 10) -> DataFrame:
    """The four top-k reports stacked into one table (report, rank, state, city, zip, ...).

    The three grouped reports all derive from one (state, city) aggregate: a
    state's population is the sum over its cities, one state's cities are a
    filter of it, and nationwide cities re-group it by name. Each branch combines
    per task before its shuffle, Catalyst prunes each branch's scan to the
    columns it needs and pushes the state filter into the scan.
    """
    z = _zip_col(zips)
    groups = zips.groupBy("state", "city").agg(F.count(z).alias("num_zips"),
                                               F.sum("pop").alias("population"))

    def ranked(df: DataFrame, name: str, *order: Column) -> DataFrame:
        # each input holds at most k rows; rank them in report order
        return (df.withColumn("report", F.lit(name))
                .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))

    pop_order = (F.desc_nulls_last("population"),)
    big = populous_zips(zips, min_pop, k)
    states = (groups.groupBy("state").agg(F.sum("population").alias("population"))
              .orderBy(*pop_order, F.asc_nulls_first("state")).limit(k))
    one_state = (groups.where(F.col("state") == F.lit(state)).select("city", "num_zips", "population")
                 .orderBy(*pop_order, F.asc_nulls_first("city")).limit(k))
    cities = (groups.groupBy("city").agg(F.sum("num_zips").alias("num_zips"),
                                         F.sum("population").alias("population"))
              .orderBy(*pop_order, F.asc_nulls_first("city")).limit(k))
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    parts = [
        ranked(big, "populous_zips", F.desc("pop"), F.asc("zip"))
        .select("report", "rank", "state", "city", "zip", null_l.alias("num_zips"),
                F.col("pop").alias("population")),
        ranked(states, "state_population", *pop_order, F.asc_nulls_first("state"))
        .select("report", "rank", "state", null_s.alias("city"), null_s.alias("zip"),
                null_l.alias("num_zips"), "population"),
        ranked(one_state, "ca_city_population", *pop_order, F.asc_nulls_first("city"))
        .select("report", "rank", F.lit(state).alias("state"), "city", null_s.alias("zip"),
                "num_zips", "population"),
        ranked(cities, "city_population", *pop_order, F.asc_nulls_first("city"))
        .select("report", "rank", null_s.alias("state"), "city", null_s.alias("zip"),
                "num_zips", "population"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Columns each report shows, in the job's printout.
REPORT_COLUMNS = {
    "populous_zips": ["state", "city", "zip", "population"],
    "state_population": ["state", "population"],
    "ca_city_population": ["city", "num_zips", "population"],
    "city_population": ["city", "num_zips", "population"],
}


def pop_quantiles(zips: DataFrame, probabilities: Sequence[float] = (0.5, 0.9),
                  names: Sequence[str] = ("p50", "p90")) -> DataFrame:
    """Per state, the exact record count ``n`` and approximate ``pop`` quantiles.

    ``percentile_approx`` keeps a bounded summary per state, merged from partial
    summaries of each task, so a large state never gathers into one sorted list.
    """
    from quarry.operators.sketches import quantiles
    kept = zips.where(F.col("state").isNotNull() & F.col("pop").isNotNull())
    return quantiles(kept, ["state"], "pop", probabilities, names, count_name="n")


def distinct_cities(zips: DataFrame) -> DataFrame:
    """Per state, the estimated number of distinct city names (HyperLogLog++)."""
    from quarry.operators.sketches import distinct_estimate
    kept = zips.where(F.col("state").isNotNull() & F.col("city").isNotNull())
    return distinct_estimate(kept, ["state"], "city", "est_cities")


#: Mean radius of the earth in km.
EARTH_KM = 6371.0


def population_subtotals(zips: DataFrame) -> DataFrame:
    """Population and ZIP codes by state, ZIP prefix and city with every subtotal, from one scan.

    ``by_state``, ``by_prefix`` and ``by_city`` say which columns a row groups by, so a missing state or city in the data
    is told apart from a subtotal. Each record counts once in each of the eight groupings.
    """
    rows = zips.select("state", F.substring(F.col(_zip_col(zips)), 1, 3).alias("zip_prefix"), "city", "pop")
    flags = [(F.grouping(c) == 0).alias(f"by_{c.removeprefix('zip_')}") for c in ("state", "zip_prefix", "city")]
    return (rows.cube("state", "zip_prefix", "city")
            .agg(*flags, F.count(F.lit(1)).alias("num_zips"), F.sum("pop").alias("population"))
            .select("by_state", "by_prefix", "by_city", "state", "zip_prefix", "city", "num_zips", "population"))


def _located(zips: DataFrame) -> DataFrame:
    """(zip, pop, lon, lat); both coordinates are null unless they are a longitude and a latitude in degrees."""
    lon, lat = F.get("loc", F.lit(0)), F.get("loc", F.lit(1))
    usable = (F.size("loc") == 2) & ~F.isnan(lon) & ~F.isnan(lat) & lon.between(-180, 180) & lat.between(-90, 90)
    return zips.select(F.col(_zip_col(zips)).alias("zip"), "pop", F.when(usable, lon).alias("lon"),
                       F.when(usable, lat).alias("lat"))


def _within(places: DataFrame, radius_km: float) -> DataFrame:
    """All pairs of ``places`` (lon, lat, ...) at most ``radius_km`` apart, a place with itself included.

    The first place is (lon0, lat0), the second one keeps its columns; ``km`` is their distance. Places are put
    on a sphere in a grid of cubes as wide as the radius, so all places in reach lie in the 27 cubes around a
    place, also near the poles and across the 180th meridian. An equality join on the cube finds them.
    """
    a, b = F.radians("lon"), F.radians("lat")
    cube = [F.floor(axis * EARTH_KM / radius_km) for axis in (F.cos(b) * F.cos(a), F.cos(b) * F.sin(a), F.sin(b))]
    placed = places.select("*", *[c.alias(name) for c, name in zip(cube, "xyz")])
    around = placed.select(F.col("lon").alias("lon0"), F.col("lat").alias("lat0"), "x", "y", "z")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    half = lambda c: F.pow(F.sin(F.radians(c) / 2), 2)
    chord = half(F.col("lat") - F.col("lat0")) + (
        F.cos(F.radians("lat")) * F.cos(F.radians("lat0")) * half(F.col("lon") - F.col("lon0")))
    km = 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    return around.join(placed, ["x", "y", "z"]).drop("x", "y", "z").withColumn("km", km).where(F.col("km") <= radius_km)


def population_within_reach(zips: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """For each ZIP code, the ZIP codes at most ``radius_km`` away and their population (``zip, n_zips, population``).

    Records at one place are added up before places are compared. A record without a usable location (longitude
    and latitude in degrees) has nulls and counts for no other.
    """
    rows = _located(zips)
    places = rows.where(F.col("lon").isNotNull()).groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n"), F.sum("pop").alias("pop"))
    reach = (_within(places, radius_km).groupBy("lon0", "lat0")
             .agg(F.sum("n").alias("n_zips"), F.sum("pop").alias("population")))
    return (rows.join(reach, (F.col("lon") == F.col("lon0")) & (F.col("lat") == F.col("lat0")), "left")
            .select("zip", "n_zips", "population"))


def urban_areas(zips: DataFrame, radius_km: float = 10.0, min_population: int = 50_000) -> DataFrame:
    """The urban area of every ZIP code that lies in one (``zip, area, area_population``), whatever its city and state.

    A place is dense if at least ``min_population`` people live at most ``radius_km`` around it. Dense places in
    reach of each other form one area, also through a chain of others. Any other place in reach of a dense one
    belongs to the nearest one's area (ties: the smaller ZIP code) and links no areas. An area is named by its
    smallest dense ZIP code. Records without a usable location are in no area; a missing population counts 0.
    """
    ensure_checkpoint_dir(zips.sparkSession)
    rows = _located(zips).where(F.col("lon").isNotNull()).select(
        "zip", F.coalesce("pop", F.lit(0)).alias("pop"), F.struct("lon", "lat").alias("at"), "lon", "lat")
    places = rows.groupBy("lon", "lat").agg(F.sum("pop").alias("pop"), F.min("zip").alias("first_zip"))
    pairs = _within(places, radius_km).select(
        F.struct(F.col("lon0").alias("lon"), F.col("lat0").alias("lat")).alias("at"),
        F.struct("lon", "lat").alias("other"), "pop", "first_zip", "km").checkpoint()
    dense = pairs.groupBy("at").agg(F.sum("pop").alias("people")).where(F.col("people") >= min_population).select("at")
    to_dense = pairs.join(dense.select(F.col("at").alias("other")), "other").checkpoint()
    roots = connected(to_dense.join(dense, "at").select(F.col("at").alias("a"), F.col("other").alias("b")))
    centres = (to_dense.where(F.col("at") == F.col("other")).select("other", "first_zip")
               .join(roots.withColumnRenamed("node", "other"), "other", "left")
               .select("other", "first_zip", F.coalesce("root", "other").alias("root")))
    names = centres.groupBy("root").agg(F.min("first_zip").alias("area"))
    nearest = (to_dense.join(centres.join(names, "root").select("other", "area"), "other")
               .groupBy("at").agg(F.min_by("area", F.struct("km", "first_zip")).alias("area")))
    members = rows.join(nearest, "at").select("zip", "pop", "area")
    return (members.join(members.groupBy("area").agg(F.sum("pop").alias("area_population")), "area")
            .select("zip", "area", "area_population"))
