"""Queries over ``people_lines`` (line_id, path, line_no, line): comma-separated person lines.

A line is ``name,age,city`` with no quoting. ``tessera.functions.records`` types it strictly;
every query below states whether it uses the raw split (any line with three fields) or only
lines that parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text_format as tf
from tessera.functions import unicode as uni
from tessera.functions.records import person_columns, strip_one_cr
from tessera.functions.tokenize import strip_whitespace
from tessera.operators.aggregate import count_distinct_keys
from tessera.operators.similar import likely_names
from tessera.plans.tables import read_spread

TABLE = "people_lines"
RECORD_TYPE = "Pessoa"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Add the typed person columns to raw lines (see ``person_columns``)."""
    cols = person_columns(F.col("line"))
    return lines.select("*", *[c.alias(name) for name, c in cols.items()])


def people(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return parsed_lines(read_spread(spark, tables_dir, TABLE, columns or ["line_id", "path", "line_no", "line"]))


def third_field(df: DataFrame) -> DataFrame:
    """(city, n_fields) per line; city is NULL for lines with fewer than three fields."""
    return df.select(F.when(F.col("n_fields") >= 3, F.get("fields", 2)).alias("city"), "n_fields", "error")


def split_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, fields, n_fields): every comma-separated piece of every line, empties kept."""
    return people(spark, tables_dir, ["line_id", "line"]).select("line_id", "fields", F.col("n_fields").cast("int").alias("n_fields"))


def key_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, city, n_fields) for lines with at least three fields; the age is not examined."""
    df = people(spark, tables_dir, ["line_id", "line"])
    return df.where(F.col("n_fields") >= 3).select(
        "line_id", F.get("fields", 2).alias("city"), F.col("n_fields").cast("int").alias("n_fields")
    )


def parse_people_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, nome, idade, cidade, error): every line typed or marked with its reject reason."""
    return people(spark, tables_dir, ["line_id", "line"]).select("line_id", "nome", "idade", "cidade", "error")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people(spark, tables_dir).where(F.col("error").isNull())


def people_record_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, nome, idade, cidade, record_text) for every line that parses."""
    return records(spark, tables_dir).select(
        "line_id", "nome", "idade", "cidade", record_text().alias("record_text")
    )


def record_text():
    """``Pessoa(nome='...', idade=21, cidade='...')`` of a parsed line."""
    return tf.record_text(
        RECORD_TYPE,
        [
            ("nome", tf.py_repr(F.col("nome"))),
            ("idade", F.col("idade").cast("string")),
            ("cidade", tf.py_repr(F.col("cidade"))),
        ],
    )


def distinct_cities_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n: distinct third fields over lines with at least three fields (ages never examined)."""
    df = third_field(people(spark, tables_dir, ["line_id", "line"]))
    return count_distinct_keys(df.where(F.col("city").isNotNull()), "city")


def distinct_cities_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n: distinct cities over lines that parse."""
    return count_distinct_keys(records(spark, tables_dir), "cidade")


def city_job_summary(parsed: DataFrame) -> DataFrame:
    """(lines, cities_by_position, cities_by_field, records, rejected) in one aggregation pass.

    Lines are first grouped by their third field (NULL for short lines), which Spark combines
    per partition before the shuffle; the five numbers are then read off the per-city rows.
    """
    per_city = third_field(parsed).groupBy("city").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("error").isNull()).alias("records")
    )
    return per_city.agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_if(F.col("city").isNotNull()).alias("cities_by_position"),
        F.count_if(F.col("records") > 0).alias("cities_by_field"),
        F.sum("records").cast("bigint").alias("records"),
        (F.sum("lines") - F.sum("records")).cast("bigint").alias("rejected"),
    ).select(
        F.coalesce("lines", F.lit(0)).alias("lines"), "cities_by_position", "cities_by_field",
        F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("rejected", F.lit(0)).alias("rejected"),
    )


def people_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines, cities by position, cities by typed field, records and rejected lines."""
    return city_job_summary(people(spark, tables_dir, ["line_id", "line"]))


def city_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cidade, n): parsed records per city."""
    return records(spark, tables_dir).groupBy("cidade").agg(F.count(F.lit(1)).alias("n"))


def people_age_stats_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cidade, records, min_age, max_age, mean_age) over parsed lines.

    Ages are summed as decimal(38,0) so that extreme (but valid 64-bit) ages cannot overflow.
    """
    return records(spark, tables_dir).groupBy("cidade").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("idade").alias("min_age"),
        F.max("idade").alias("max_age"),
        (F.sum(F.col("idade").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1))).alias("mean_age"),
    )


def people_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, reason, n, first_line_no) for every file and reason with rejected lines."""
    rejected = people(spark, tables_dir).where(F.col("error").isNotNull())
    return rejected.groupBy("path", F.col("error").alias("reason")).agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no")
    )


def people_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line, copies, files, first_line_id) for line texts held by two or more rows."""
    lines = read_spread(spark, tables_dir, TABLE, ["line_id", "path", "line"]).select(
        "line_id", "path", strip_one_cr(F.col("line")).alias("line")
    )
    return (
        lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("path").alias("files"),
            F.min("line_id").alias("first_line_id"),
        )
        .where(F.col("copies") >= 2)
    )


def people_city_normalized_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city_key, variants, lines): city spellings grouped by a case- and composition-free key.

    Raw spellings are counted first; only the distinct spellings are folded in Python, then
    regrouped by key.
    """
    cities = third_field(people(spark, tables_dir, ["line_id", "line"])).where(F.col("city").isNotNull())
    spellings = cities.groupBy("city").agg(F.count(F.lit(1)).alias("lines"))
    keyed = spellings.select(uni.lower_nfc(uni.nfc(strip_whitespace(F.col("city")))).alias("city_key"), "city", "lines")
    return keyed.groupBy("city_key").agg(F.count(F.lit(1)).alias("variants"), F.sum("lines").alias("lines"))


def group_by_key_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, field_counts, n_lines): the field count of every line of each third field, sorted.

    Lines are first counted per (city, field count), so the shuffle and the per-city buffers hold
    one entry per distinct field count; the full sorted list is expanded only in the output row.
    """
    cities = third_field(people(spark, tables_dir, ["line_id", "line"])).where(F.col("city").isNotNull())
    runs = cities.groupBy("city", "n_fields").agg(F.count(F.lit(1)).alias("times"))
    per_city = runs.groupBy("city").agg(F.sort_array(F.collect_list(F.struct("n_fields", "times"))).alias("runs"))
    return per_city.select(
        "city",
        F.flatten(F.transform("runs", lambda r: F.array_repeat(r["n_fields"].cast("int"), r["times"].cast("int")))).alias(
            "field_counts"
        ),
        F.aggregate("runs", F.lit(0).cast("bigint"), lambda acc, r: acc + r["times"]).alias("n_lines"),
    )


def group_by_field_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cidade, records, n_records): every parsed record of each city, sorted by line_id.

    The output row of a city holds all its records, so its size follows the largest city.
    """
    rec = records(spark, tables_dir).select("cidade", F.struct("line_id", "nome", "idade").alias("r"))
    grouped = rec.groupBy("cidade").agg(F.sort_array(F.collect_list("r")).alias("records"))
    return grouped.select("cidade", "records", F.size("records").cast("bigint").alias("n_records"))


def misspelt_city_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city_key, lines, likely_key, likely_lines, distance): cities that a more frequent one resembles up to two characters."""
    spellings = records(spark, tables_dir).groupBy("cidade").agg(F.count("*").alias("n"))
    keyed = spellings.select(uni.lower_nfc(uni.nfc(strip_whitespace(F.col("cidade")))).alias("name"), "n")
    keys = keyed.where("name != ''").groupBy("name").agg(F.sum("n").alias("n"))
    return likely_names(keys).toDF("city_key", "lines", "likely_key", "likely_lines", "distance")
