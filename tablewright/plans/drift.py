"""Which columns the files of a landing directory have, since when, and where they change.

Read before a load, the report shows columns that come, go, move or change their type. CSV files
have the columns of their header. JSON-lines files have every top-level key of their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One field after each comma, quoted or plain, for a header line that a comma was put before.
FIELD = r',("(?:[^"]|"")*"|[^,]*)'
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def header_names(header: str) -> Column:
    """The column names of a CSV header line, in order."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), header), F.lit(FIELD), F.lit(1))
    plain = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(f.startswith('"') & (F.length(f) > 1), plain(f)).otherwise(f))


def json_keys(lines: DataFrame) -> DataFrame:
    """Each file's distinct ``column`` and ``type`` pairs from ``lines(file_id, line)``; a null has no type."""
    # As the only element of an array, since text after an object would be ignored.
    objects = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), "array<map<string, variant>>", STRICT_JSON)
    keys = lines.select("file_id", objects.alias("objects")).where("size(objects) = 1")
    keys = keys.select("file_id", F.explode(F.col("objects")[0]).alias("column", "value"))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    kind = (F.when(kind.isin("OBJECT", "ARRAY", "BOOLEAN", "STRING"), F.lower(kind)).when(kind != "VOID", F.lit("number")))
    return keys.select("file_id", "column", kind.alias("type")).distinct()


def schema_drift(deliveries: DataFrame, json_lines: DataFrame) -> DataFrame:
    """One row for each feed and column of ``deliveries(file_id, feed, arrived_at, header)``.

    ``files`` have the column and ``files_without`` have only others. ``places`` counts its
    positions in CSV headers; ``types`` are the JSON types of its values. Names compare as written,
    and empty ones are left out, as are lines that are no JSON object.
    """
    span = [F.min("arrived_at").alias("first_arrived"), F.max("arrived_at").alias("last_arrived")]
    heads = deliveries.where("header IS NOT NULL").groupBy("feed", "header").agg(F.count("*").alias("n"), *span)
    heads = heads.withColumn("names", header_names("header"))
    named = heads.select("*", F.posexplode("names").alias("place", "column")).where("column != ''")
    first = F.array_position("names", F.col("column")) == F.col("place") + 1
    in_csv = named.groupBy("feed", "column").agg(
        F.sum(F.when(first, F.col("n"))).alias("files"), F.min("first_arrived").alias("first_arrived"),
        F.max("last_arrived").alias("last_arrived"), F.count_distinct("place").cast("int").alias("places"), F.lit(None).cast("string").alias("types"))
    keys = json_keys(json_lines).join(deliveries.select("file_id", "feed", "arrived_at"), "file_id").where("column != ''")
    types = F.array_join(F.array_sort(F.collect_set("type")), ",")
    in_json = keys.groupBy("feed", "column").agg(
        F.count_distinct("file_id").alias("files"), *span, F.lit(None).cast("int").alias("places"), F.when(types != "", types).alias("types"))
    sizes = heads.where(F.exists("names", lambda n: n != "")).select("feed", "n")
    sizes = sizes.unionByName(keys.groupBy("feed").agg(F.count_distinct("file_id").alias("n"))).groupBy("feed").agg(F.sum("n").alias("n"))
    return in_csv.unionByName(in_json).join(sizes, "feed").select(
        "feed", "column", "files", (F.col("n") - F.col("files")).alias("files_without"), "first_arrived", "last_arrived", "places", "types")


def landing_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``schema_drift`` over the Parquet tables inbox_files, people_lines and flight_lines in ``tables_dir``."""
    people, flights = (spark.read.parquet(f"{tables_dir}/{name}.parquet").select("file_id", "line") for name in ("people_lines", "flight_lines"))
    return schema_drift(spark.read.parquet(f"{tables_dir}/inbox_files.parquet"), people.unionByName(flights))


# The same report as SQL over tables named like the inputs, for headers without quoted names.
SCHEMA_DRIFT_SQL = r"""
WITH h AS (SELECT file_id, feed, arrived_at, unnest(string_split(header, ',')) AS "column", generate_subscripts(string_split(header, ','), 1) AS place,
                  NULL AS type FROM inbox_files WHERE header IS NOT NULL),
lines AS (SELECT file_id, line::JSON AS j FROM (SELECT file_id, line FROM people_lines UNION ALL SELECT file_id, line FROM flight_lines)
          WHERE json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'),
k AS (SELECT DISTINCT file_id, unnest(json_keys(j)) AS "column",
             unnest(list_transform(json_keys(j), lambda x: json_type(j, '$."' || x || '"'))) AS type FROM lines),
a AS (SELECT * FROM h UNION ALL
      SELECT file_id, feed, arrived_at, "column", NULL, CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(type)
             WHEN type = 'VARCHAR' THEN 'string' WHEN type <> 'NULL' THEN 'number' END FROM k JOIN inbox_files USING (file_id)),
b AS (SELECT * FROM a WHERE "column" <> ''),
n AS (SELECT feed, count(DISTINCT file_id) AS n FROM b GROUP BY feed)
SELECT feed, "column", count(DISTINCT file_id) AS files, any_value(n) - count(DISTINCT file_id) AS files_without,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived,
       nullif(count(DISTINCT place), 0)::INTEGER AS places, string_agg(DISTINCT type, ',' ORDER BY type) AS types
FROM b JOIN n USING (feed) GROUP BY feed, "column"
"""
