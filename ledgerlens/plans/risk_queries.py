"""Named jobs over the bank-risk tables: rule checks, credit portfolio and
concentration, market value-at-risk and its backtest, tick validation,
key-risk-indicator status, operational losses and trends, liquidity, capital,
risk appetite and portfolio scenarios.

Constants ending in ``_SQL`` state what a job returns in plain SQL over the
same tables; the test suite compares each job with its statement on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.risk import credit, liquidity, market, operational, positions, report
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def validate_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit.validate_constraints(_t(spark, tables_dir, "bank_customers"), _t(spark, tables_dir, "loans"))


CREDIT_PORTFOLIO_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans),
s AS (SELECT l.*, coalesce(c.customer_type, 'unmatched') AS segment
      FROM l LEFT JOIN bank_customers c ON l.customer_id = c.customer_id),
g AS (SELECT segment, count(*) AS loans, CAST(sum(loan_amount) AS DECIMAL(25,2)) AS exposure,
             sum(CASE WHEN loan_status IN ('defaulted', 'charged_off') THEN loan_amount ELSE 0 END) AS d
      FROM s GROUP BY ROLLUP (segment))
SELECT segment, loans, exposure, CAST(d AS DOUBLE) / CAST(exposure AS DOUBLE) AS pd,
       CAST(exposure AS DOUBLE) * (CAST(d AS DOUBLE) / CAST(exposure AS DOUBLE)) AS expected_loss,
       CASE WHEN CAST(d AS DOUBLE) / CAST(exposure AS DOUBLE) < 0.05 THEN 'low'
            WHEN CAST(d AS DOUBLE) / CAST(exposure AS DOUBLE) < 0.15 THEN 'medium' ELSE 'high' END AS band
FROM g
"""


def credit_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit.credit_portfolio(_t(spark, tables_dir, "loans"), _t(spark, tables_dir, "bank_customers"))


CONCENTRATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans WHERE loan_status IN ('active', 'defaulted')),
s AS (SELECT l.*, coalesce(c.customer_type, 'unmatched') AS segment
      FROM l LEFT JOIN bank_customers c ON l.customer_id = c.customer_id),
t AS (SELECT CAST(sum(loan_amount) AS DECIMAL(25,2)) AS total FROM s),
o AS (SELECT customer_id, CAST(sum(loan_amount) AS DOUBLE) / (SELECT CAST(total AS DOUBLE) FROM t) AS sh,
             sum(loan_amount) AS e FROM s GROUP BY customer_id),
g AS (SELECT segment, CAST(sum(loan_amount) AS DOUBLE) / (SELECT CAST(total AS DOUBLE) FROM t) AS sh
      FROM s GROUP BY segment)
SELECT (SELECT total FROM t) AS total_exposure,
       (SELECT sum(sh) FROM (SELECT sh FROM o ORDER BY e DESC, customer_id LIMIT 10)) AS top10_share,
       (SELECT sum(sh * sh) FROM o) AS hhi_obligor,
       (SELECT sum(sh * sh) FROM g) AS hhi_segment,
       (SELECT segment FROM g ORDER BY sh DESC, segment LIMIT 1) AS max_segment,
       (SELECT max(sh) FROM g) AS max_segment_share,
       (SELECT CAST(count(*) AS INTEGER) FROM g WHERE sh > 0.25) AS breaches
"""


def concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit.concentration(_t(spark, tables_dir, "loans"), _t(spark, tables_dir, "bank_customers"))


def value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.value_at_risk(_t(spark, tables_dir, "market_data"))


def var_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.var_backtest(_t(spark, tables_dir, "market_data"))


VALIDATE_MARKET_TICKS_SQL = """
WITH d AS (SELECT data_id, count(*) AS copies, bool_or(price <= 0) AS bad,
                  bool_or(coalesce(bid_price > ask_price, false)) AS crossed, bool_or(volume IS NULL) AS nv
           FROM market_data GROUP BY data_id),
a AS (SELECT sum(copies - 1) AS replayed, sum(CASE WHEN bad THEN copies ELSE 0 END) AS bad_price,
             sum(CASE WHEN crossed THEN copies ELSE 0 END) AS crossed,
             sum(CASE WHEN nv THEN copies ELSE 0 END) AS missing_volume,
             sum(CASE WHEN bad OR crossed THEN copies ELSE copies - 1 END) AS al, sum(copies) AS n FROM d)
SELECT rule, CAST(v AS BIGINT) AS violations, CAST(n - al AS BIGINT) AS clean_rows FROM a,
  (VALUES ('replayed'), ('bad_price'), ('crossed'), ('missing_volume'), ('all')) r(rule),
  LATERAL (SELECT CASE rule WHEN 'replayed' THEN replayed WHEN 'bad_price' THEN bad_price
                  WHEN 'crossed' THEN crossed WHEN 'missing_volume' THEN missing_volume ELSE al END AS v)
"""


def validate_market_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of the tick table; clean ticks and the quarantined rows
    (with their rule) are written as tables of this run."""
    ticks = _t(spark, tables_dir, "market_data")
    clean, quarantine = market.split_ticks(ticks)
    run = new_run_dir(spark, "market_ticks")
    clean.write.mode("errorifexists").parquet(f"{run}/clean_ticks")
    quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    return market.validate_ticks(ticks)


THRESHOLD_STATUS_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kri_name, business_line
                                                       ORDER BY measurement_date DESC, kri_id DESC) AS r
                          FROM risk_indicators) WHERE r = 1),
s AS (SELECT *, CASE WHEN threshold_green IS NULL OR threshold_red IS NULL OR threshold_green = threshold_red THEN 'Unknown'
              WHEN threshold_red > threshold_green THEN
                CASE WHEN kri_value >= threshold_red THEN 'Red'
                     WHEN threshold_amber IS NOT NULL AND kri_value >= threshold_amber THEN 'Amber' ELSE 'Green' END
              ELSE CASE WHEN kri_value <= threshold_red THEN 'Red'
                     WHEN threshold_amber IS NOT NULL AND kri_value <= threshold_amber THEN 'Amber' ELSE 'Green' END
              END AS status FROM l)
SELECT kri_name, business_line, measurement_date, kri_value, status, status IN ('Amber', 'Red') AS alert FROM s
"""


def threshold_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operational.threshold_status(_t(spark, tables_dir, "risk_indicators"))


OPERATIONAL_LOSSES_SQL = """
SELECT business_line, event_type, CAST(date_trunc('month', event_date) AS DATE) AS month, currency,
       count(*) AS events, CAST(sum(loss_amount) AS DECIMAL(25,2)) AS gross,
       CAST(sum(coalesce(recovery_amount, 0)) AS DECIMAL(25,2)) AS recovered,
       CAST(sum(loss_amount - coalesce(recovery_amount, 0)) AS DECIMAL(25,2)) AS net,
       count(*) FILTER (WHERE loss_amount >= 10000 AND loss_amount < 100000) AS events_low,
       count(*) FILTER (WHERE loss_amount >= 100000 AND loss_amount < 1000000) AS events_medium,
       count(*) FILTER (WHERE loss_amount >= 1000000) AS events_high
FROM loss_events GROUP BY ALL
"""


def operational_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operational.operational_losses(_t(spark, tables_dir, "loss_events"))


RISK_TREND_SQL = """
WITH b AS (SELECT min(date_trunc('month', event_date)) AS f, max(date_trunc('month', event_date)) AS l FROM loss_events),
m AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
lines AS (SELECT DISTINCT business_line FROM loss_events),
n AS (SELECT business_line, CAST(date_trunc('month', event_date) AS DATE) AS month,
             CAST(sum(loss_amount - coalesce(recovery_amount, 0)) AS DOUBLE) AS net FROM loss_events GROUP BY ALL),
s AS (SELECT lines.business_line, m.month, coalesce(n.net, 0) AS net,
             CAST(datediff('month', (SELECT f FROM b), m.month) AS DOUBLE) AS t
      FROM lines CROSS JOIN m LEFT JOIN n ON n.business_line = lines.business_line AND n.month = m.month),
r AS (SELECT business_line, CAST(count(*) AS INTEGER) AS months, regr_slope(net, t) AS slope,
             regr_intercept(net, t) AS intercept, max(t) AS lt, arg_max(net, t) AS last FROM s GROUP BY business_line)
SELECT r.business_line, months, slope,
       CASE WHEN slope > 0 THEN 'increasing' WHEN slope < 0 THEN 'decreasing' ELSE 'stable' END AS direction,
       last - p.net AS last_change, intercept + slope * (lt + 1) AS projection
FROM r LEFT JOIN s p ON p.business_line = r.business_line AND p.t = r.lt - 1
"""


def risk_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operational.risk_trend(_t(spark, tables_dir, "loss_events"))


def liquidity_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return liquidity.liquidity_ratios(
        _t(spark, tables_dir, "cash_flows"), _t(spark, tables_dir, "funding_sources"),
        _t(spark, tables_dir, "portfolio_positions"),
    )


CAPITAL_COMPLIANCE_SQL = """
WITH c AS (SELECT CAST(sum(CASE WHEN funding_type = 'capital' THEN amount END) AS DOUBLE) AS capital FROM funding_sources),
p AS (SELECT position_date, CAST(sum(market_value) AS DECIMAL(25,2)) AS portfolio_value,
             CAST(sum(abs(market_value)) AS DOUBLE) AS exposure,
             sum(CAST(abs(market_value) AS DOUBLE) * coalesce(CAST(risk_weight AS DOUBLE), 1.0)) AS rwa
      FROM portfolio_positions GROUP BY position_date),
r AS (SELECT p.*, CASE WHEN rwa <> 0 THEN capital / rwa END AS capital_ratio,
             CASE WHEN exposure <> 0 THEN capital / exposure END AS leverage_ratio FROM p, c)
SELECT position_date, portfolio_value, rwa, capital_ratio, leverage_ratio,
       capital_ratio - 0.08 AS capital_buffer, leverage_ratio - 0.03 AS leverage_buffer,
       CASE WHEN capital_ratio - 0.08 >= 0 AND leverage_ratio - 0.03 >= 0 THEN 'compliant' ELSE 'breach' END AS status
FROM r
"""


def capital_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return liquidity.capital_compliance(_t(spark, tables_dir, "portfolio_positions"), _t(spark, tables_dir, "funding_sources"))


def appetite_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return liquidity.appetite_utilization(credit_portfolio(spark, tables_dir), concentration(spark, tables_dir))


def portfolio_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return liquidity.portfolio_scenarios(
        credit_portfolio(spark, tables_dir), value_at_risk(spark, tables_dir),
        _t(spark, tables_dir, "portfolio_positions"), _t(spark, tables_dir, "funding_sources"),
    )


def mark_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions.mark_positions(_t(spark, tables_dir, "portfolio_positions"), _t(spark, tables_dir, "market_data"))


def portfolio_value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions.portfolio_value_at_risk(_t(spark, tables_dir, "portfolio_positions"), _t(spark, tables_dir, "market_data"))


def risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the headline figures of all risk dimensions as a table."""
    rows = report.risk_report(
        credit_portfolio(spark, tables_dir), concentration(spark, tables_dir), capital_compliance(spark, tables_dir),
        liquidity_ratios(spark, tables_dir), threshold_status(spark, tables_dir),
    )
    path = f"{new_run_dir(spark, 'risk_report')}/report"
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
