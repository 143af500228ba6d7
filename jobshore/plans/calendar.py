"""The report's daily calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import FRENCH_MONTHS

# French day names, Monday first (Monday is day 0 of the week).
FRENCH_DAYS = ("lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche")


def calendar_columns(day: Column) -> list[Column]:
    """Calendar attributes of a date column, in the dimension's order."""
    months = F.array(*[F.lit(m) for m in FRENCH_MONTHS])
    days = F.array(*[F.lit(d) for d in FRENCH_DAYS])
    weekday = F.weekday(day)  # Monday = 0
    month_name = F.element_at(months, F.month(day))
    return [
        day.alias("Date"),
        F.year(day).alias("Année"),
        F.quarter(day).alias("Trimestre"),
        F.month(day).alias("MoisNombre"),
        F.dayofmonth(day).alias("Jour"),
        (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).alias("DateNombre"),
        month_name.alias("MoisNom"),
        F.concat(F.substring(month_name, 1, 3), F.lit(" "), F.year(day).cast("string")).alias("MoisCalendrier"),
        F.concat(F.lit("T"), F.quarter(day).cast("string"), F.lit(" "), F.year(day).cast("string"))
        .alias("TrimestreCalendrier"),
        weekday.alias("JourSemaine"),
        F.element_at(days, weekday + 1).alias("NomJourSemaine"),
        F.date_add(day, 6 - weekday).alias("FinSemaine"),
    ]


def calendar_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in [start, end): 2010-01-01 to 2099-12-31 gives
    32,871 rows.  Days are generated by ``range`` across partitions."""
    n = (end - start).days
    days = spark.range(0, max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def calendar_for_dates(dates: DataFrame, col: str) -> DataFrame:
    """The calendar from 1 January of the first year to 31 December of the
    last year in which ``col`` has a date."""
    bounds = dates.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).filter(F.col("lo").isNotNull())
    span = bounds.select(F.explode(F.sequence(F.trunc("lo", "year"),
                                              F.date_sub(F.add_months(F.trunc("hi", "year"), 12), 1))).alias("d"))
    return span.select(*calendar_columns(F.col("d")))
