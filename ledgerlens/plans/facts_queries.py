"""Named jobs over the stored facts table (``development_facts``) and the
stored risk profiles (``risk_profiles``): dashboard selections and KPIs,
rankings, window features, scalers, encoders and rule-based scores.

Constants ending in ``_SQL`` state what a job returns in plain SQL over the
same tables (as views named after them); the test suite compares each job
with its statement on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.indicators import unpack_long
from ledgerlens.functions.scores import add_risk_scores
from ledgerlens.operators import analytics, cleaning, scaling, timeseries
from ledgerlens.operators.ranking import ordinal_rank
from ledgerlens.sources.tables import read_facts, read_profiles
from ledgerlens.taxonomy import ALL_INDICES, COMPONENT_INDICES, OVERALL_INDEX

ENTITY, PERIOD = "country_code", "year"


def facts_series(facts: DataFrame) -> DataFrame:
    """One row per (country_code, year): the one with the smallest id."""
    return cleaning.first_per_key(facts, [ENTITY, PERIOD], "id")


# ---------------------------------------------------------------- selections

FILTER_PANEL_SQL = """
SELECT id, country_code, region, year, overall_financial_development_index
FROM development_facts
WHERE region IN ('Eastern Littoral', 'Sub-Arctic Rim') AND year BETWEEN 2000 AND 2015
"""


def filter_panel(spark: SparkSession, tables_dir: str, countries=(), regions=("Eastern Littoral", "Sub-Arctic Rim"),
                 years=(2000, 2015)) -> DataFrame:
    """Dashboard selection by countries, regions and an inclusive year range."""
    rows = cleaning.filter_panel(read_facts(spark, tables_dir), countries, regions, years)
    return rows.select("id", "country_code", "region", "year", OVERALL_INDEX)


PERIOD_SNAPSHOT_SQL = """
SELECT id, country_code, year, region, overall_financial_development_index
FROM development_facts WHERE year = (SELECT max(year) FROM development_facts)
"""


def period_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the latest year of the whole table."""
    rows = cleaning.latest_period_rows(read_facts(spark, tables_dir), PERIOD)
    return rows.select("id", "country_code", "year", "region", OVERALL_INDEX)


def entity_series(spark: SparkSession, tables_dir: str, countries: list[str] | None = None) -> DataFrame:
    """Overall index by year of chosen entities (default: the 5 smallest codes)
    and the eight components of the first, in long form."""
    facts = read_facts(spark, tables_dir)
    series = facts_series(facts.select("id", ENTITY, PERIOD, *ALL_INDICES))
    if countries:
        chosen = spark.createDataFrame([(c, i) for i, c in enumerate(countries)], f"{ENTITY} string, __ord int")
    else:
        chosen = facts.select(ENTITY).distinct().orderBy(ENTITY).limit(5)
        chosen = chosen.withColumn("__ord", F.row_number().over(Window.orderBy(ENTITY)) - 1)
    picked = series.join(F.broadcast(chosen), on=ENTITY, how="inner")
    overall = picked.select(ENTITY, PERIOD, F.lit("overall").alias("series"), F.col(OVERALL_INDEX).alias("value"))
    first = picked.where(F.col("__ord") == 0)
    comps = analytics.unpivot(first, [ENTITY, PERIOD], COMPONENT_INDICES, "series", "value")
    return overall.unionByName(comps)


DROP_NULL_TARGET_SQL = """
SELECT id, country_code, year, overall_financial_development_index FROM development_facts
WHERE overall_financial_development_index IS NOT NULL AND NOT isnan(overall_financial_development_index)
"""


def drop_null_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cleaning.drop_null_target(read_facts(spark, tables_dir), OVERALL_INDEX)
    return rows.select("id", "country_code", "year", OVERALL_INDEX)


def last_period_split(df: DataFrame, share: float = 0.2, min_periods: int = 5, period: str = PERIOD) -> DataFrame:
    """Add ``part``: 'test' for the last floor(share k) of k distinct periods.

    The distinct periods form a small table (one row per period)."""
    years = df.select(period).distinct()
    k = years.count()
    if k < min_periods:
        raise ValueError(f"only {k} distinct periods; a test split needs at least {min_periods}")
    n_test = int(k * share)
    ranked = years.withColumn("__r", F.row_number().over(Window.orderBy(F.col(period).desc())))
    parts = ranked.select(period, F.when(F.col("__r") <= n_test, "test").otherwise("train").alias("part"))
    return df.join(F.broadcast(parts), on=period, how="inner")


def split_last_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test split of rows from 2000: the last fifth of years is test."""
    rows = read_facts(spark, tables_dir).where(F.col(PERIOD) >= 2000).select("id", PERIOD)
    return last_period_split(rows).select("id", PERIOD, "part")


# ---------------------------------------------------------------- aggregates


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of index columns."""
    return analytics.correlation_pairs(read_facts(spark, tables_dir), list(ALL_INDICES))


PERIOD_AVERAGE_SQL = """
SELECT year, avg(overall_financial_development_index) AS mean_overall,
       count(DISTINCT CASE WHEN overall_financial_development_index IS NOT NULL THEN country_code END) AS entities
FROM development_facts GROUP BY year
"""


def period_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = read_facts(spark, tables_dir)
    return facts.groupBy(PERIOD).agg(
        F.avg(OVERALL_INDEX).alias("mean_overall"),
        F.count_distinct(F.when(F.col(OVERALL_INDEX).isNotNull(), F.col(ENTITY))).alias("entities"),
    )


def trend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.yearly_trend(read_facts(spark, tables_dir), list(ALL_INDICES), PERIOD)


GROUP_AVERAGE_SQL = """
SELECT region, mean_overall,
       CAST(row_number() OVER (ORDER BY mean_overall ASC NULLS LAST, region) AS INTEGER) AS rank
FROM (SELECT region, avg(overall_financial_development_index) AS mean_overall
      FROM development_facts WHERE region IS NOT NULL GROUP BY region)
"""


def group_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = read_facts(spark, tables_dir)
    per = facts.where(F.col("region").isNotNull()).groupBy("region").agg(F.avg(OVERALL_INDEX).alias("mean_overall"))
    # One row per region: a small, bounded ordering.
    w = Window.orderBy(F.col("mean_overall").asc_nulls_last(), F.col("region"))
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


SELECTION_KPIS_SQL = """
WITH sel AS (SELECT * FROM development_facts WHERE year BETWEEN 2000 AND 2019),
latest AS (SELECT max(year) AS y FROM sel)
SELECT (SELECT avg(overall_financial_development_index) FROM sel) AS mean_overall,
       (SELECT count(DISTINCT country_code) FROM sel) AS entities,
       (SELECT y FROM latest) AS latest_year,
       (SELECT country_code FROM sel WHERE year = (SELECT y FROM latest)
          AND overall_financial_development_index IS NOT NULL
        ORDER BY overall_financial_development_index DESC, country_code LIMIT 1) AS top_entity,
       (SELECT count(DISTINCT s.country_code) FROM sel s JOIN risk_profiles p
          ON s.country_code = p.country_code AND s.year = p.year
        WHERE s.year = (SELECT y FROM latest) AND p.systemic_risk_score > 50) AS high_risk
"""


def selection_kpis(spark: SparkSession, tables_dir: str, years=(2000, 2019)) -> DataFrame:
    """Mean overall index, entity count, latest year, its top entity and its
    count of entities with a systemic risk score above 50."""
    sel = cleaning.filter_panel(read_facts(spark, tables_dir), (), (), years)
    profiles = read_profiles(spark, tables_dir)
    head = sel.agg(
        F.avg(OVERALL_INDEX).alias("mean_overall"),
        F.count_distinct(ENTITY).alias("entities"),
        F.max(PERIOD).alias("latest_year"),
    )
    latest = cleaning.latest_period_rows(sel, PERIOD)
    top = latest.where(F.col(OVERALL_INDEX).isNotNull()).agg(
        F.min_by(ENTITY, F.struct(-F.col(OVERALL_INDEX), F.col(ENTITY))).alias("top_entity")
    )
    risky = profiles.where(F.col("systemic_risk_score") > 50).select(ENTITY, PERIOD).distinct()
    high = latest.join(risky, on=[ENTITY, PERIOD], how="left_semi").agg(F.count_distinct(ENTITY).alias("high_risk"))
    return cleaning.attach_one_row(cleaning.attach_one_row(head, top), high).select(
        "mean_overall", "entities", F.col("latest_year").cast("int"), "top_entity", "high_risk"
    )


OVERVIEW_KPIS_SQL = """
WITH l AS (SELECT max(year) AS y FROM development_facts)
SELECT (SELECT y FROM l) AS latest_year,
       (SELECT avg(overall_financial_development_index) FROM development_facts WHERE year = (SELECT y FROM l)) AS mean_overall,
       (SELECT count(*) FROM development_facts WHERE year = (SELECT y FROM l)) AS latest_rows,
       (SELECT max(year) - min(year) + 1 FROM development_facts) AS span_years,
       (SELECT count(DISTINCT country_code) FROM development_facts) AS entities
"""


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = read_facts(spark, tables_dir)
    whole = facts.agg(
        (F.max(PERIOD) - F.min(PERIOD) + 1).cast("int").alias("span_years"),
        F.count_distinct(ENTITY).alias("entities"),
    )
    latest = cleaning.latest_period_rows(facts, PERIOD).agg(
        F.max(PERIOD).cast("int").alias("latest_year"),
        F.avg(OVERALL_INDEX).alias("mean_overall"),
        F.count(F.lit(1)).alias("latest_rows"),
    )
    return cleaning.attach_one_row(latest, whole).select(
        "latest_year", "mean_overall", "latest_rows", "span_years", "entities"
    )


COMPONENT_MEANS_SQL = """
WITH l AS (SELECT * FROM development_facts WHERE year = (SELECT max(year) FROM development_facts)),
u AS (UNPIVOT l ON access_institutions_index, access_markets_index, depth_institutions_index, depth_markets_index,
      efficiency_institutions_index, efficiency_markets_index, stability_institutions_index, stability_markets_index
      INTO NAME component VALUE v)
SELECT c.component, avg(u.v) AS mean_value, count(u.v) AS n
FROM (VALUES ('access_institutions_index'), ('access_markets_index'), ('depth_institutions_index'),
             ('depth_markets_index'), ('efficiency_institutions_index'), ('efficiency_markets_index'),
             ('stability_institutions_index'), ('stability_markets_index')) c(component)
LEFT JOIN u ON u.component = c.component GROUP BY c.component
"""


def component_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = cleaning.latest_period_rows(read_facts(spark, tables_dir), PERIOD)
    aggs = []
    for c in COMPONENT_INDICES:
        aggs.append(F.struct(F.lit(c).alias("component"), F.avg(c).alias("mean_value"), F.count(c).alias("n")))
    return latest.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("r")).select("r.*")


HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(overall_financial_development_index AS DOUBLE) AS x FROM development_facts
           WHERE year = (SELECT max(year) FROM development_facts)
             AND overall_financial_development_index IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM v),
grid AS (SELECT CAST(range AS INTEGER) AS bin, lo + (range - 1) * w AS lower, lo + range * w AS upper, lo, hi
         FROM range(1, 21), b)
SELECT g.bin, g.lower, g.upper, count(v.x) AS count
FROM grid g LEFT JOIN v
  ON CASE WHEN g.hi = g.lo THEN g.bin = 1 ELSE v.x >= g.lower AND (v.x < g.upper OR g.bin = 20) END
GROUP BY g.bin, g.lower, g.upper
"""


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = cleaning.latest_period_rows(read_facts(spark, tables_dir), PERIOD)
    return analytics.equal_width_histogram(latest, OVERALL_INDEX, 20)


GROUP_BOX_STATS_SQL = """
WITH v AS (SELECT region, overall_financial_development_index AS x FROM development_facts
           WHERE region IS NOT NULL AND overall_financial_development_index IS NOT NULL),
q AS (SELECT region, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY region)
SELECT q.region, count(*) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS lower_whisker,
       max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (region) GROUP BY q.region
"""


def group_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = analytics.box_stats(read_facts(spark, tables_dir), "region", OVERALL_INDEX)
    return out.select("region", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def entity_rankings(spark: SparkSession, tables_dir: str, year: int = 2019, k: int = 10) -> DataFrame:
    """Per index in one year: the k highest and k lowest entities with the
    index's count, median and mean."""
    rows = read_facts(spark, tables_dir).where(F.col(PERIOD) == year)
    long = analytics.unpivot(rows, ["id", ENTITY], ALL_INDICES).where(F.col("value").isNotNull())
    stats = long.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("count"), F.percentile("value", F.lit(0.5)).alias("median"), F.avg("value").alias("mean")
    )
    lists = analytics.ranked_lists(long, "indicator", k, "value", [F.col(ENTITY).asc(), F.col("id").asc()])
    return lists.join(F.broadcast(stats), on="indicator", how="inner").select(
        "indicator", "list", F.col("rank").cast("int"), ENTITY, "value", "count", "median", "mean"
    )


def top_bottom_k(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    """Top 15 of a chosen year; top and bottom 5 of the latest year."""
    facts = read_facts(spark, tables_dir).select(ENTITY, PERIOD, "id", OVERALL_INDEX)
    valued = F.col(OVERALL_INDEX).isNotNull()
    ties = [F.col(ENTITY).asc(), F.col("id").asc()]
    chosen = facts.where(valued & (F.col(PERIOD) == year)).orderBy(F.col(OVERALL_INDEX).desc(), *ties).limit(15)
    latest = cleaning.latest_period_rows(facts, PERIOD).where(valued)
    top5 = latest.orderBy(F.col(OVERALL_INDEX).desc(), *ties).limit(5)
    bottom5 = latest.orderBy(F.col(OVERALL_INDEX).asc(), *ties).limit(5)
    parts = []
    for name, frame, desc in (("top15_%d" % year, chosen, True), ("top5_latest", top5, True), ("bottom5_latest", bottom5, False)):
        order = F.col(OVERALL_INDEX).desc() if desc else F.col(OVERALL_INDEX).asc()
        ranked = frame.withColumn("rank", F.row_number().over(Window.orderBy(order, *ties)).cast("int"))
        parts.append(ranked.select(F.lit(name).alias("list"), "rank", ENTITY, PERIOD, F.col(OVERALL_INDEX).alias("value")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


DETAIL_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY country_name NULLS FIRST, year, id) AS INTEGER) AS position,
       country_name, country_code, year, region,
       round_even(overall_financial_development_index, 2) AS overall,
       round_even(access_institutions_index, 2) AS access_institutions,
       round_even(depth_institutions_index, 2) AS depth_institutions,
       round_even(stability_institutions_index, 2) AS stability_institutions
FROM (SELECT * FROM development_facts ORDER BY country_name DESC NULLS LAST, year DESC, id DESC LIMIT 50)
"""


def detail_table(spark: SparkSession, tables_dir: str, rows: int = 50) -> DataFrame:
    """The last ``rows`` facts rows in (name, year, id) order, rounded half-even."""
    facts = read_facts(spark, tables_dir)
    tail = facts.orderBy(F.col("country_name").desc_nulls_last(), F.col(PERIOD).desc(), F.col("id").desc()).limit(rows)
    w = Window.orderBy(F.col("country_name").asc_nulls_first(), F.col(PERIOD), F.col("id"))
    return tail.select(
        F.row_number().over(w).cast("int").alias("position"),
        "country_name", ENTITY, PERIOD, "region",
        F.bround(OVERALL_INDEX, 2).alias("overall"),
        F.bround("access_institutions_index", 2).alias("access_institutions"),
        F.bround("depth_institutions_index", 2).alias("depth_institutions"),
        F.bround("stability_institutions_index", 2).alias("stability_institutions"),
    )


DISTINCT_VALUES_SQL = """
SELECT 'country_code' AS field, country_code AS value,
       CAST(row_number() OVER (ORDER BY country_code) AS INTEGER) AS position
FROM (SELECT DISTINCT country_code FROM development_facts WHERE country_code IS NOT NULL)
UNION ALL
SELECT 'region', region, CAST(row_number() OVER (ORDER BY region) AS INTEGER)
FROM (SELECT DISTINCT region FROM development_facts WHERE region IS NOT NULL)
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), CAST(row_number() OVER (ORDER BY year) AS INTEGER)
FROM (SELECT DISTINCT year FROM development_facts WHERE year IS NOT NULL)
"""


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct entities, regions and years for the selectors."""
    facts = read_facts(spark, tables_dir)
    parts = []
    for field in (ENTITY, "region", PERIOD):
        vals = facts.select(F.col(field)).where(F.col(field).isNotNull()).distinct()
        num = F.col(field).cast("bigint") if field == PERIOD else F.lit(None).cast("bigint")
        parts.append(vals.select(F.lit(field).alias("field"), F.col(field).cast("string").alias("value"), num.alias("__num")))
    allv = parts[0].unionByName(parts[1]).unionByName(parts[2])
    ranked = ordinal_rank(allv, ["field"], [F.col("__num").asc_nulls_first(), F.col("value")], "position")
    return ranked.select("field", "value", F.col("position").cast("int"))


RISK_WATCHLIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY country_code, id) AS INTEGER) AS position, country_code,
       overall_financial_development_index AS overall,
       CASE WHEN overall_financial_development_index > 0.7 THEN 'Low'
            WHEN overall_financial_development_index > 0.5 THEN 'Medium' ELSE 'High' END AS level,
       CASE WHEN overall_financial_development_index > 0.5 THEN 'Standard monitoring' ELSE 'Monitor closely' END AS action
FROM (SELECT * FROM development_facts WHERE year = (SELECT max(year) FROM development_facts)
      ORDER BY country_code, id LIMIT 10)
"""


def risk_watchlist(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    latest = cleaning.latest_period_rows(read_facts(spark, tables_dir), PERIOD)
    first = latest.orderBy(ENTITY, "id").limit(rows)
    v = F.col(OVERALL_INDEX)
    level = F.when(v > 0.7, "Low").when(v > 0.5, "Medium").otherwise("High")
    return first.select(
        F.row_number().over(Window.orderBy(ENTITY, "id")).cast("int").alias("position"),
        ENTITY,
        v.alias("overall"),
        level.alias("level"),
        F.when(level == "High", "Monitor closely").otherwise("Standard monitoring").alias("action"),
    )


# ---------------------------------------------------------------- windows and features


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["depth_institutions_index", OVERALL_INDEX]
    series = facts_series(read_facts(spark, tables_dir).select("id", ENTITY, PERIOD, *cols))
    out = timeseries.rolling_volatility(series, cols, ENTITY, PERIOD)
    return out.select(ENTITY, PERIOD, *[f"{c}_volatility" for c in cols])


def rolling_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["depth_institutions_index", OVERALL_INDEX]
    series = facts_series(read_facts(spark, tables_dir).select("id", ENTITY, PERIOD, *cols))
    out = timeseries.rolling_trend(series, cols, ENTITY, PERIOD)
    return out.select(ENTITY, PERIOD, *[f"{c}_trend" for c in cols])


def relative_to_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = read_facts(spark, tables_dir).select("id", "income_group", "region", OVERALL_INDEX)
    out = timeseries.group_relative(facts, OVERALL_INDEX, "income_group", "overall_relative_to_income")
    out = timeseries.group_relative(out, OVERALL_INDEX, "region", "overall_relative_to_region")
    return out.select("id", "overall_relative_to_income", "overall_relative_to_region")


def quartile_labels(df: DataFrame, value: str, group: str, tie: str = "id") -> DataFrame:
    """Add ``quartile``: Q1..Q4 by ordinal rank r of n values in the group,
    label max(1, ceil(4(r-1)/(n-1))); NULL for a NULL value or group or n = 1.
    Ranks come from range partitions, so a large group is not one task."""
    ok = F.col(value).isNotNull() & F.col(group).isNotNull()
    ranked = ordinal_rank(df.where(ok), [group], [F.col(value), F.col(tie)], "__r", "__n")
    label = F.when(
        F.col("__n") > 1,
        F.concat(F.lit("Q"), F.greatest(F.lit(1), F.ceil(4.0 * (F.col("__r") - 1) / (F.col("__n") - 1))).cast("string")),
    )
    labelled = ranked.withColumn("quartile", label).drop("__r", "__n")
    rest = df.where(~ok).withColumn("quartile", F.lit(None).cast("string"))
    return labelled.unionByName(rest)


def quartile_in_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = read_facts(spark, tables_dir).select("id", "income_group", OVERALL_INDEX)
    return quartile_labels(facts, OVERALL_INDEX, "income_group").select("id", "quartile")


def sequence_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = facts_series(read_facts(spark, tables_dir).select("id", ENTITY, PERIOD, *ALL_INDICES))
    out = timeseries.sequence_windows(series, COMPONENT_INDICES, OVERALL_INDEX, ENTITY, PERIOD, 10)
    return out.select(ENTITY, PERIOD, "steps", F.col(OVERALL_INDEX).alias("target"))


PERIOD_FEATURES_SQL = """
SELECT id,
       CASE WHEN max(year) OVER () = min(year) OVER () THEN NULL
            ELSE (year - min(year) OVER ()) / (max(year) OVER () - min(year) OVER ()) END AS year_normalized,
       CAST(floor(year / 10) * 10 AS INTEGER) AS decade
FROM development_facts
"""


def period_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = read_facts(spark, tables_dir).select("id", PERIOD)
    bounds = facts.agg(F.min(PERIOD).alias("__lo"), F.max(PERIOD).alias("__hi"))
    j = cleaning.attach_one_row(facts, bounds)
    span = (F.col("__hi") - F.col("__lo")).cast("double")
    return j.select(
        "id",
        F.when(span != 0, (F.col(PERIOD) - F.col("__lo")) / span).alias("year_normalized"),
        (F.floor(F.col(PERIOD) / 10) * 10).cast("int").alias("decade"),
    )


def unpack_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, code, value) for every key of each row's stored JSON object."""
    return unpack_long(read_facts(spark, tables_dir), "id")


INTERACTION_FEATURES_SQL = """
SELECT id, access_institutions_index * depth_institutions_index AS access_depth_institutions,
       efficiency_institutions_index * stability_institutions_index AS efficiency_stability_institutions,
       depth_institutions_index * depth_markets_index AS depth_institutions_markets
FROM development_facts
"""


def interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = read_facts(spark, tables_dir)
    return f.select(
        "id",
        (F.col("access_institutions_index") * F.col("depth_institutions_index")).alias("access_depth_institutions"),
        (F.col("efficiency_institutions_index") * F.col("stability_institutions_index")).alias("efficiency_stability_institutions"),
        (F.col("depth_institutions_index") * F.col("depth_markets_index")).alias("depth_institutions_markets"),
    )


RISK_SCORES_SQL = """
WITH s AS (
  SELECT id,
    CASE WHEN overall_financial_development_index IS NULL THEN NULL
         ELSE least(greatest(100 * overall_financial_development_index, 0), 100) END AS d,
    CASE WHEN stability_institutions_index IS NULL AND stability_markets_index IS NULL THEN NULL
         ELSE greatest(100 - 100 * ((coalesce(stability_institutions_index, 0) + coalesce(stability_markets_index, 0))
              / ((stability_institutions_index IS NOT NULL)::INT + (stability_markets_index IS NOT NULL)::INT)), 0) END AS s,
    CASE WHEN efficiency_markets_index IS NULL THEN 50.0 ELSE greatest(100 - 100 * efficiency_markets_index, 0) END AS v,
    CASE WHEN efficiency_institutions_index IS NULL AND stability_institutions_index IS NULL THEN NULL
         ELSE 100 * (coalesce(efficiency_institutions_index, 0) + coalesce(stability_institutions_index, 0))
              / ((efficiency_institutions_index IS NOT NULL)::INT + (stability_institutions_index IS NOT NULL)::INT) END AS q
  FROM development_facts)
SELECT id, d AS financial_development_score, s AS systemic_risk_score, v AS market_volatility_score,
       q AS institutional_quality_score,
       CASE WHEN d IS NULL AND s IS NULL AND v IS NULL THEN 'Unknown'
            ELSE CASE WHEN m <= 25 THEN 'Low' WHEN m <= 50 THEN 'Medium' WHEN m <= 75 THEN 'High' ELSE 'Very High' END
       END AS risk_category
FROM (SELECT *, ((CASE WHEN d IS NULL OR d = 0 THEN 50 ELSE 100 - d END)
               + (CASE WHEN s IS NULL OR s = 0 THEN 50 ELSE s END)
               + (CASE WHEN v IS NULL OR v = 0 THEN 50 ELSE v END)) / 3.0 AS m FROM s)
"""


def risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Development, systemic, volatility and institutional scores and the risk
    category of every facts row."""
    scored = add_risk_scores(read_facts(spark, tables_dir))
    return scored.select(
        "id", "financial_development_score", "systemic_risk_score", "market_volatility_score",
        "institutional_quality_score", "risk_category",
    )


FACTS_WITH_RISK_SQL = """
SELECT f.id AS fact_id, p.id AS profile_id, p.financial_development_score, p.systemic_risk_score,
       p.market_volatility_score, p.institutional_quality_score, p.risk_category
FROM development_facts f LEFT JOIN risk_profiles p ON f.country_code = p.country_code AND f.year = p.year
"""


def facts_with_risk_frame(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join of facts to stored profiles on (country_code, year)."""
    p = profiles.select(
        F.col("id").alias("profile_id"), ENTITY, PERIOD, "financial_development_score", "systemic_risk_score",
        "market_volatility_score", "institutional_quality_score", "risk_category",
    )
    return facts.join(p, on=[ENTITY, PERIOD], how="left")


def facts_with_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = facts_with_risk_frame(read_facts(spark, tables_dir), read_profiles(spark, tables_dir))
    return joined.select(
        F.col("id").alias("fact_id"), "profile_id", "financial_development_score", "systemic_risk_score",
        "market_volatility_score", "institutional_quality_score", "risk_category",
    )


# ---------------------------------------------------------------- imputation, scaling, encoding


def impute_simple(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = read_facts(spark, tables_dir)
    out = scaling.impute_simple(facts, list(ALL_INDICES), ["region", "income_group"])
    return out.select("id", "region", "income_group", "depth_institutions_index", "efficiency_markets_index", OVERALL_INDEX)


def _scaled(spark: SparkSession, tables_dir: str, method: str) -> DataFrame:
    facts = read_facts(spark, tables_dir).select("id", *ALL_INDICES)
    out = scaling.scale(facts, list(ALL_INDICES), method)
    return out.select("id", "depth_institutions_index", "stability_institutions_index", OVERALL_INDEX)


def scale_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled(spark, tables_dir, "robust")


def scale_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled(spark, tables_dir, "standard")


def scale_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled(spark, tables_dir, "minmax")


LABEL_ENCODE_SQL = """
WITH r AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT coalesce(region, 'Unknown') AS label FROM development_facts)),
i AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT coalesce(income_group, 'Unknown') AS label FROM development_facts))
SELECT f.id, r.code AS region_encoded, i.code AS income_encoded
FROM development_facts f JOIN r ON coalesce(f.region, 'Unknown') = r.label
JOIN i ON coalesce(f.income_group, 'Unknown') = i.label
"""


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = read_facts(spark, tables_dir).select("id", "region", "income_group")
    out = scaling.label_encode(facts, "region", "region_encoded")
    out = scaling.label_encode(out, "income_group", "income_encoded")
    return out.select("id", "region_encoded", "income_encoded")


# ---------------------------------------------------------------- scans and status

SCAN_FACTS_SQL = """
SELECT id, country_code, country_name, year, region, income_group, access_institutions_index, access_markets_index,
       depth_institutions_index, depth_markets_index, efficiency_institutions_index, efficiency_markets_index,
       stability_institutions_index, stability_markets_index, overall_financial_development_index
FROM development_facts WHERE year >= 2000 ORDER BY country_code, year, id
"""


def scan_facts(spark: SparkSession, tables_dir: str, from_year: int = 2000) -> DataFrame:
    """Modelling view: keys, groups and indices from ``from_year``, by key.
    The year predicate reaches the Parquet scan."""
    facts = read_facts(spark, tables_dir)
    return (
        facts.where(F.col(PERIOD) >= from_year)
        .select("id", ENTITY, "country_name", PERIOD, "region", "income_group", *ALL_INDICES)
        .orderBy(ENTITY, PERIOD, "id")
    )


ETL_RUN_STATUS_SQL = """
SELECT count(*) AS stored_rows, count(DISTINCT (country_code, year)) AS distinct_keys,
       count(DISTINCT country_code) AS distinct_entities, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN max(created_at) IS NULL THEN max(updated_at) WHEN max(updated_at) IS NULL THEN max(created_at)
            ELSE greatest(max(created_at), max(updated_at)) END AS last_update
FROM development_facts
"""


def etl_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = read_facts(spark, tables_dir)
    keys = facts.select(ENTITY, PERIOD).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
    head = facts.agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct(ENTITY).alias("distinct_entities"),
        F.min(PERIOD).cast("int").alias("first_year"),
        F.max(PERIOD).cast("int").alias("last_year"),
        F.greatest(F.max("created_at"), F.max("updated_at")).alias("last_update"),
    )
    return cleaning.attach_one_row(head, keys).select(
        "stored_rows", "distinct_keys", "distinct_entities", "first_year", "last_year", "last_update"
    )

