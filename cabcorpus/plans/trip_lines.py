"""Raw trip deliveries: headerless comma-separated lines.

Two readings of a line exist, for two jobs:

* **validation** (``validate_trip_lines``) splits on every comma, quotes
  meaning nothing, and accepts only strictly well-formed lines: eight fields,
  a numeric id, two exact datetimes and five plain decimals.  Accepted lines
  feed the upsert, the streaming ingest and the centroid computed from lines;
  the rest go to a quarantine table with the first rule they break.
* **ingest** (``parse_trip_lines_csv``) is a lossless copy: every non-empty
  line becomes a typed row, CSV quoting honoured, unparseable numbers NULL.

Both are column expressions over the line table, so each line is handled by
the task that reads it; nothing shuffles until a job groups by trip id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.functions.columns import as_column
from cabcorpus.functions.datetime import parse_strict_datetime
from cabcorpus.operators.relational import argmax_per_group
from cabcorpus.plans.trips import TRIP_COLUMNS, hourly_pickup_centroid, valid_trips_sql
from cabcorpus.session import new_work_dir
from cabcorpus.sources.files import read_table, scan_csv_inferred, scan_text, write_parquet

NUMBER_COLUMNS = ["start_longitude", "start_latitude", "end_longitude", "end_latitude", "cost"]
TEXT_COLUMNS = ["trip_id", "start_datetime", "end_datetime"]
TRIP_LINE_FIELD_COUNT = 8

# A trip id: 1 to 20 ASCII digits.
TRIP_ID_REGEX = r"^[0-9]{1,20}\z"
# A plain decimal as validation accepts it: optional minus, digits, optional point and digits.
PLAIN_DECIMAL_REGEX = r"^-?[0-9]+(\.[0-9]+)?\z"
# A decimal as ingest accepts it (after trimming spaces): optional sign, digits and/or a fraction.
LOOSE_DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A field with the comma before it: in quotes, where a doubled quote stands for one, or plain.
# No part gives back what it has matched, so a line with many quotes is read in one pass.
CSV_FIELD_REGEX = r',(?:"(?:[^"]++|"")*+"?)?+[^,]*+'
QUOTED_FIELD_REGEX = r'^,"((?:[^"]++|"")*+)"?((?s:.*+))'

VALIDATION_REASONS = ["field_count", "trip_id", "datetime", "number"]


def strip_carriage_return(line: str | Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(as_column(line), "\r\\z", "")


def validate_trip_lines(lines: DataFrame) -> DataFrame:
    """Check every line; adds ``fields``, ``reason`` (first failing rule or
    NULL) and ``ok``.

    Rules, in order: ``field_count`` (not exactly eight comma fields),
    ``trip_id`` (field 1 not 1-20 digits), ``datetime`` (field 2 or 3 not an
    exact ``yyyy-MM-dd HH:mm:ss`` with a real date and time), ``number``
    (a field 4-8 not a plain decimal).
    """
    fields = F.split(strip_carriage_return("line"), ",", -1)
    field = [F.get(fields, i) for i in range(TRIP_LINE_FIELD_COUNT)]
    numbers_ok = F.lit(True)
    for f in field[3:]:
        numbers_ok = numbers_ok & f.rlike(PLAIN_DECIMAL_REGEX)
    reason = (F.when(F.size(fields) != TRIP_LINE_FIELD_COUNT, F.lit("field_count"))
              .when(~field[0].rlike(TRIP_ID_REGEX), F.lit("trip_id"))
              .when(parse_strict_datetime(field[1]).isNull() | parse_strict_datetime(field[2]).isNull(),
                    F.lit("datetime"))
              .when(~numbers_ok, F.lit("number")))
    return (lines.withColumn("fields", fields)
            .withColumn("reason", reason)
            .withColumn("ok", F.col("reason").isNull()))


def typed_trip_rows(validated: DataFrame, number_type: str = "float") -> DataFrame:
    """Well-formed lines as trip rows (``line_no`` kept); numbers cast to
    ``number_type`` straight from their text."""
    ok = validated.where(F.col("ok"))
    field = [F.get(F.col("fields"), i) for i in range(TRIP_LINE_FIELD_COUNT)]
    cols = [F.col("line_no")]
    cols += [field[i].alias(name) for i, name in enumerate(TEXT_COLUMNS)]
    cols += [field[3 + i].cast(number_type).alias(name) for i, name in enumerate(NUMBER_COLUMNS)]
    return ok.select(*cols)


def line_rejects(validated: DataFrame) -> DataFrame:
    """Failing lines with their text and reason (the quarantine rows)."""
    return validated.where(~F.col("ok")).select("line_no", "line", "reason")


def write_validated_lines(validated: DataFrame, typed_dest: str, quarantine_dest: str,
                          number_type: str = "float") -> tuple[DataFrame, DataFrame]:
    """Write well-formed lines as typed trip rows and failing lines to a
    quarantine table; returns both tables read back from storage."""
    spark = validated.sparkSession
    write_parquet(typed_trip_rows(validated, number_type), typed_dest)
    write_parquet(line_rejects(validated), quarantine_dest)
    return spark.read.parquet(typed_dest), spark.read.parquet(quarantine_dest)


def csv_fields(line: str | Column, n: int) -> list[Column]:
    """The first ``n`` fields of a comma-separated line; NULL where it has fewer.

    A field that begins with a quote ends at the next single quote, or with the
    line; it may hold commas and loses its quotes.  Quotes elsewhere in a field
    are ordinary signs.
    """
    found = F.regexp_extract_all(F.concat(F.lit(","), as_column(line)), F.lit(CSV_FIELD_REGEX), 0)

    def content(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, QUOTED_FIELD_REGEX, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith(',"'), F.concat(inner, F.regexp_extract(field, QUOTED_FIELD_REGEX, 2))).otherwise(
            F.substring(field, 2, 2 ** 31 - 1))

    return [content(F.get(found, i)) for i in range(n)]


def parse_trip_lines_csv(lines: DataFrame) -> DataFrame:
    """Every non-empty line (after one trailing carriage return is removed)
    as a typed trip row, with declared column types.

    Quoted fields may hold commas; missing trailing fields are NULL; fields
    after the eighth are ignored.  Ids and datetimes stay text exactly as in
    the field, also when empty.  A number is read after trimming spaces;
    anything that is not a decimal (``N/A``, ``$12.50``, a decimal comma,
    empty) becomes NULL.  Other columns of ``lines`` are carried along.
    """
    others = [F.col(f"`{c}`") for c in lines.columns if c != "line"]
    text = strip_carriage_return("line")
    names = TEXT_COLUMNS + NUMBER_COLUMNS
    fields = [field.alias(name) for field, name in zip(csv_fields(text, len(names)), names)]
    parsed = lines.where(text != "").select(*others, F.struct(*fields).alias("r"))
    cols = others + [F.col(f"r.{name}").alias(name) for name in TEXT_COLUMNS]
    for name in NUMBER_COLUMNS:
        raw = F.trim(F.col(f"r.{name}"))
        cols.append(F.when(raw.rlike(LOOSE_DECIMAL_REGEX), raw.try_cast("float")).alias(name))
    return parsed.select(*cols)


def ingest_trip_files(spark: SparkSession, path: str, dest: str) -> DataFrame:
    """Write the comma-separated text files under ``path`` as a typed trip
    table at ``dest`` (refusing an existing destination) and return it."""
    lines = scan_text(spark, path).select(F.col("value").alias("line"))
    write_parquet(parse_trip_lines_csv(lines), dest)
    return spark.read.parquet(dest)


def ingest_trip_lines(lines: DataFrame, dest: str) -> DataFrame:
    """Write the typed copy of a delivery as Parquet at ``dest`` (refusing an
    existing destination) and return the written table.

    Rows are sorted by ``line_no`` inside each task only, which keeps the
    Parquet min/max statistics of ``line_no`` tight without a shuffle.
    """
    typed = parse_trip_lines_csv(lines).sortWithinPartitions("line_no")
    write_parquet(typed, dest)
    return lines.sparkSession.read.parquet(dest)


def ingest_table(df: DataFrame, dest: str) -> DataFrame:
    """Copy a table unchanged to Parquet at ``dest`` (refusing an existing
    destination) and return the written table."""
    write_parquet(df, dest)
    return df.sparkSession.read.parquet(dest)


def latest_line_per_trip(typed: DataFrame) -> DataFrame:
    """Per trip id, the row of the well-formed line with the greatest line_no."""
    return argmax_per_group(typed, ["trip_id"], ["line_no"], ["line_no", *TRIP_COLUMNS[1:]])


def first_line_per_trip(typed: DataFrame) -> DataFrame:
    """Per trip id, the row of the well-formed line with the smallest line_no."""
    best = typed.groupBy("trip_id").agg(F.min(F.struct("line_no", *TRIP_COLUMNS[1:])).alias("_first"))
    return best.select("trip_id", *[F.col(f"_first.{c}").alias(c) for c in ["line_no", *TRIP_COLUMNS[1:]]])


def upsert_trips(trips: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """Merge a delivery into a trip table by trip id.

    Trips whose id the delivery does not mention stay unchanged (as often as
    they occur); every delivered id gets one row, its latest line.  Applying
    the same delivery again yields the same table.
    """
    winners = latest_line_per_trip(typed_lines).select(*TRIP_COLUMNS)
    untouched = trips.select(*TRIP_COLUMNS).join(winners.select("trip_id"), "trip_id", "left_anti")
    return untouched.unionByName(winners)


def trip_line_corrections(trips: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """For every trip id held by both the trip table and a delivery: each
    distinct stored version of its end time and fare next to the delivery's
    latest line for that id, and the fare change.

    Both sides are reduced before they meet: the delivery to one row per id
    (its latest line), the table to its distinct (id, end time, fare)
    versions with a per-task combine, so re-sent copies of a hot id never
    reach the join one by one.
    """
    new = latest_line_per_trip(typed_lines).select(
        "trip_id", "line_no", F.col("end_datetime").alias("new_end_datetime"), F.col("cost").alias("new_cost"))
    old = trips.groupBy("trip_id", F.col("end_datetime").alias("old_end_datetime"),
                        F.col("cost").alias("old_cost")).agg(F.count(F.lit(1)).alias("old_rows"))
    return old.join(new, "trip_id").select(
        "trip_id", "line_no", "old_end_datetime", "new_end_datetime", "old_cost", "new_cost", "old_rows",
        (F.col("new_cost").cast("double") - F.col("old_cost").cast("double")).alias("cost_change"))


def hourly_pickup_centroid_from_lines(lines: DataFrame) -> DataFrame:
    """Hourly pickup centroid straight from raw lines: well-formed lines are
    typed (numbers as double), cleaned and averaged; malformed ones skipped."""
    typed = typed_trip_rows(validate_trip_lines(lines), number_type="double")
    return hourly_pickup_centroid(typed.select(*TRIP_COLUMNS))


# ---------------------------------------------------------------- jobs over a folder of tables

def run_trip_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a delivery, write typed and quarantined lines, report each line."""
    work = new_work_dir(spark, "trip_line_validation")
    validated = validate_trip_lines(read_table(spark, data_dir, "trip_lines"))
    typed, rejects = write_validated_lines(validated, f"{work}/trips", f"{work}/quarantine")
    return (typed.select("line_no", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("reason"))
            .unionByName(rejects.select("line_no", F.lit(False).alias("ok"), "reason")))


def run_trip_line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_trip_rows(validate_trip_lines(read_table(spark, data_dir, "trip_lines")))
    return trip_line_corrections(read_table(spark, data_dir, "trips"), typed)


def run_hourly_pickup_centroid_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_pickup_centroid_from_lines(read_table(spark, data_dir, "trip_lines"))


def run_ingest_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "ingest_trip_lines")
    return ingest_trip_lines(read_table(spark, data_dir, "trip_lines"), f"{work}/trips")


def run_ingest_trip_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "ingest_trip_vendors")
    return ingest_table(read_table(spark, data_dir, "trip_vendors").select("trip_id", "vendor"),
                        f"{work}/trip_vendors")


def run_trip_upsert_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivery (quarantining bad lines), merge it into the trip
    table and write the merged table to a fresh folder."""
    work = new_work_dir(spark, "trip_upsert")
    validated = validate_trip_lines(read_table(spark, data_dir, "trip_lines"))
    typed, _ = write_validated_lines(validated, f"{work}/delivery", f"{work}/quarantine")
    merged = upsert_trips(read_table(spark, data_dir, "trips"), typed)
    write_parquet(merged, f"{work}/trips")
    return spark.read.parquet(f"{work}/trips")


def run_infer_trip_line_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivery out as a CSV text file and read it back with
    inferred types."""
    work = new_work_dir(spark, "infer_trip_line_schema")
    lines = read_table(spark, data_dir, "trip_lines")
    lines.select(strip_carriage_return("line").alias("value")).write.text(f"{work}/lines")
    return scan_csv_inferred(spark, f"{work}/lines", TRIP_COLUMNS)


# ---------------------------------------------------------------- SQL statements of the results (DuckDB dialect)

_DUCK_FIELDS = "string_split(regexp_replace(line, '\\r$', ''), ',')"
_DUCK_STRICT_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                   "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")
_DUCK_NUM_OK = " AND ".join(f"regexp_full_match(f[{i}], '-?[0-9]+(\\.[0-9]+)?')" for i in range(4, 9))

TRIP_LINE_VALIDATION_SQL = f"""
SELECT line_no, reason IS NULL AS ok, reason FROM (
  SELECT line_no,
    CASE WHEN len(f) <> 8 THEN 'field_count'
         WHEN NOT regexp_full_match(f[1], '[0-9]{{1,20}}') THEN 'trip_id'
         WHEN {_DUCK_STRICT_TS.format(c='f[2]')} IS NULL OR {_DUCK_STRICT_TS.format(c='f[3]')} IS NULL THEN 'datetime'
         WHEN NOT ({_DUCK_NUM_OK}) THEN 'number' END AS reason
  FROM (SELECT line_no, {_DUCK_FIELDS} AS f FROM trip_lines) s) r
"""



def _duck_ok_lines(number_type: str) -> str:
    return f"""
SELECT line_no, f[1] AS trip_id, f[2] AS start_datetime, f[3] AS end_datetime,
       CAST(f[4] AS {number_type}) AS start_longitude, CAST(f[5] AS {number_type}) AS start_latitude,
       CAST(f[6] AS {number_type}) AS end_longitude, CAST(f[7] AS {number_type}) AS end_latitude,
       CAST(f[8] AS {number_type}) AS cost
FROM (SELECT line_no, {_DUCK_FIELDS} AS f FROM trip_lines) s
WHERE line_no IN (SELECT line_no FROM ({TRIP_LINE_VALIDATION_SQL}) v WHERE ok)
"""

TRIP_UPSERT_FROM_LINES_SQL = f"""
WITH src AS ({_duck_ok_lines('FLOAT')}),
win AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY line_no DESC) AS rn
                                    FROM src) x WHERE rn = 1)
SELECT trip_id, start_datetime, end_datetime, start_longitude, start_latitude, end_longitude, end_latitude, cost
FROM trips WHERE trip_id NOT IN (SELECT trip_id FROM src)
UNION ALL
SELECT trip_id, start_datetime, end_datetime, start_longitude, start_latitude, end_longitude, end_latitude, cost
FROM win
"""

TRIP_LINE_CORRECTIONS_SQL = f"""
WITH src AS ({_duck_ok_lines('FLOAT')}),
win AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY line_no DESC) AS rn
                                    FROM src) x WHERE rn = 1),
old AS (SELECT trip_id, end_datetime AS old_end_datetime, cost AS old_cost, count(*) AS old_rows
        FROM trips GROUP BY 1, 2, 3)
SELECT o.trip_id, w.line_no, o.old_end_datetime, w.end_datetime AS new_end_datetime, o.old_cost, w.cost AS new_cost,
       o.old_rows, CAST(w.cost AS DOUBLE) - CAST(o.old_cost AS DOUBLE) AS cost_change
FROM old o JOIN win w ON o.trip_id = w.trip_id
"""

FIRST_LINE_PER_TRIP_SQL = f"""
WITH src AS ({_duck_ok_lines('FLOAT')})
SELECT trip_id, line_no, start_datetime, end_datetime, start_longitude, start_latitude, end_longitude,
       end_latitude, cost
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY line_no) AS rn FROM src) x WHERE rn = 1
"""

INGEST_TRIP_VENDORS_SQL = "SELECT trip_id, vendor FROM trip_vendors"

HOURLY_PICKUP_CENTROID_FROM_LINES_SQL = f"""
SELECT CAST(hour AS INTEGER) AS hour, avg(start_lon) AS longitude, avg(start_lat) AS latitude
FROM ({valid_trips_sql(f"({_duck_ok_lines('DOUBLE')})")}) v GROUP BY hour ORDER BY hour
"""
