"""Functions for use in SQL text, by analysts who write queries rather than
DataFrame code.  Spark inlines their bodies, so they cost no more than the
expressions themselves.  They last as long as the session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = [
    r"""rate_percent(entry STRING) RETURNS DOUBLE
        COMMENT 'A percentage written as text, such as 13.49%; null if unreadable'
        RETURN try_cast(regexp_replace(entry, '[\\s%]', '') AS DOUBLE)""",
    r"""leading_number(entry STRING) RETURNS INT
        COMMENT 'The first whole number in a text, such as 36 in 36 months; null if there is none'
        RETURN try_cast(regexp_extract(entry, '(\\d+)', 1) AS INT)""",
    """month_start(entry STRING) RETURNS DATE
        COMMENT 'The first day of a month written as Dec-2015; null if unreadable'
        RETURN to_date(try_to_timestamp(trim(entry), 'MMM-yyyy'))""",
    """equal_payments(lent DOUBLE, percent DOUBLE, months INT, issued DATE)
        RETURNS TABLE (number INT, due_month DATE, principal DOUBLE, interest DOUBLE)
        COMMENT 'The monthly payments of a loan with a yearly rate in percent; none if a term is missing'
        RETURN SELECT number, CAST(add_months(issued, number) AS DATE),
                      lent * CASE WHEN percent = 0 THEN 1 / months
                                  ELSE percent / 1200 * exp((number - 1 - months) * log1p(percent / 1200)) / -expm1(-months * log1p(percent / 1200)) END,
                      lent * CASE WHEN percent = 0 THEN 0
                                  ELSE percent / 1200 * expm1((number - 1 - months) * log1p(percent / 1200)) / expm1(-months * log1p(percent / 1200)) END
               FROM explode(CASE WHEN months > 0 AND percent >= 0 AND NOT isnan(percent) AND issued IS NOT NULL
                                 THEN sequence(1, months) ELSE CAST(array() AS ARRAY<INT>) END) AS t(number)""",
]


def register_functions(spark: SparkSession) -> None:
    for function in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}")
