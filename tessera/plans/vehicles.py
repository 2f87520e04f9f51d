"""Vehicle incidents: accidents labelled with the make and model year of the vehicle's sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import label


def parse_incidents(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Sales (``I``) and accidents (``A``) from comma-separated incident lines.

    Fields: 0 ``incident_id`` (as an integer, NULL if not one), 1 type, 2 VIN,
    3 make, 5 year; a missing field is NULL.  Lines of any other type are dropped.
    """
    parts = F.split(F.col(line_col), ",", -1)
    split = lines.select(parts.alias("_f"))
    return (split.select(
        F.get("_f", 0).try_cast("long").alias("incident_id"),
        F.get("_f", 1).alias("incident_type"),
        F.get("_f", 2).alias("vin"),
        F.get("_f", 3).alias("make"),
        F.get("_f", 5).alias("year"))
        .where(F.col("incident_type").isin("I", "A")))


def accidents_with_make(incidents: DataFrame) -> DataFrame:
    """Each accident with the make and year of its VIN's sale (the sale with the greatest id wins).

    Line order does not matter.  The sales are reduced to one row per VIN by an
    aggregation (combined map-side) and joined to the accidents; a VIN with
    many accidents never gathers its rows in one place.
    """
    sales = (incidents.where(F.col("incident_type") == "I")
             .groupBy("vin")
             .agg(F.max_by(F.struct("make", "year"),
                           F.struct(F.col("incident_id").isNotNull(), "incident_id")).alias("_sale")))
    accidents = incidents.where(F.col("incident_type") == "A").select("incident_id", "vin")
    joined = accidents.join(sales, on=accidents["vin"].eqNullSafe(sales["vin"]), how="left")
    return joined.select("incident_id", accidents["vin"],
                         F.col("_sale.make").alias("make"), F.col("_sale.year").alias("year"))


def accident_report(incidents: DataFrame) -> DataFrame:
    """Accidents per ``make-year`` label; ``-`` collects accidents of vehicles with no sale."""
    labelled = accidents_with_make(incidents).select(label("make", "year").alias("label"))
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("accidents"))


_INCIDENTS_SQL = """
WITH f AS (SELECT string_split(line, ',') AS p FROM incident_lines),
inc AS (SELECT TRY_CAST(p[1] AS BIGINT) AS incident_id, p[2] AS t, p[3] AS vin, p[4] AS make, p[6] AS year
        FROM f WHERE p[2] IN ('I', 'A')),
sale AS (SELECT vin, make, year FROM inc WHERE t = 'I'
         QUALIFY row_number() OVER (PARTITION BY vin ORDER BY incident_id DESC NULLS LAST) = 1),
acc AS (SELECT a.incident_id, a.vin, s.make, s.year FROM inc a
        LEFT JOIN sale s ON a.vin IS NOT DISTINCT FROM s.vin WHERE a.t = 'A')
"""

ACCIDENTS_WITH_MAKE_SQL = _INCIDENTS_SQL + "SELECT incident_id, vin, make, year FROM acc"

ACCIDENT_REPORT_SQL = _INCIDENTS_SQL + """
SELECT coalesce(make, '') || '-' || coalesce(year, '') AS label, count(*) AS accidents
FROM acc GROUP BY 1
"""
