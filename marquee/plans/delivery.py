"""Deliveries of raw '::' files: typed loads, quarantine, type inference and reports.

``landing_lines`` holds the text lines of delivered ``users.dat``,
``movies.dat`` and ``ratings.dat`` files, one delivery per folder. Every line
is parsed on its own (see ``marquee.sources.landing``), so a delivery of any
size is parsed in parallel; the report suite then runs for every folder in
one job, with the folder as an extra key on every join, aggregation and
ranking.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import is_blank, is_decimal_text, is_integer_text, split_fields, strip_one_cr
from marquee.operators.skew import split_join
from marquee.plans import suite
from marquee.sources.delimited import read_lines
from marquee.schema import DELIVERED_FILES
from marquee.sources.landing import accepted_rows, folder_of, load_delivered, parse_lines, quarantine
from marquee.sources.runs import newest_run, write_parts, write_run
from marquee.sources.sinks import replace_partitions
from marquee.sources.storage import materialise, scratch_path, stored

SUITE_SCOPE = ["folder"]
QUARANTINE = ("path", "line_no", "line", "reason")


def load_delivered_ratings(lines: DataFrame) -> DataFrame:
    """Typed rows of every accepted ratings.dat line."""
    return load_delivered(lines, "ratings.dat")


def load_delivered_users(lines: DataFrame) -> DataFrame:
    """Typed rows of every accepted users.dat line."""
    return load_delivered(lines, "users.dat")


def load_delivered_movies(lines: DataFrame) -> DataFrame:
    """Typed rows of every accepted movies.dat line."""
    return load_delivered(lines, "movies.dat")


def quarantine_delivered_lines(lines: DataFrame) -> DataFrame:
    """Every rejected delivered line with the first reason that applies."""
    return quarantine(lines)


def store_delivery(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the typed tables and the quarantine under ``out_dir``, one partition per folder.

    Each file kind is parsed once; accepted rows go to ``<out_dir>/<kind>``
    and rejected lines to ``<out_dir>/quarantine``. A rerun of a delivery
    replaces that folder's partitions, also where it has no rows any more.
    """
    written = {}
    rejected = []
    folders = []
    for file_name in ("users.dat", "movies.dat", "ratings.dat"):
        parsed = materialise(parse_lines(lines, file_name).withColumn("folder", folder_of("path")))
        kind = file_name.removesuffix(".dat")
        accepted = parsed.where(F.col("reason").isNull()).drop("line", "reason")
        path = f"{out_dir.rstrip('/')}/{kind}"
        folders.append(parsed.select("folder").distinct())
        replace_partitions(accepted, path, "folder", folders[-1])
        written[kind] = path
        rejected.append(parsed.where(F.col("reason").isNotNull()).select("folder", "path", "line_no", "line", "reason"))
    q = rejected[0].unionByName(rejected[1]).unionByName(rejected[2])
    written["quarantine"] = f"{out_dir.rstrip('/')}/quarantine"
    replace_partitions(q, written["quarantine"], "folder", folders[0].union(folders[1]).union(folders[2]))
    return written


def load_file_kind(lines: DataFrame, file_name: str, store: str) -> DataFrame:
    """Load the delivered ``file_name`` files into ``<store>/<kind>`` and their rejected lines into ``<store>/quarantine``.

    Files of a folder that is delivered again replace what it brought before,
    also where a file is now missing. Returns the accepted rows.
    """
    parsed = stored(parse_lines(lines, file_name), scratch_path(lines.sparkSession, "parsed"))
    files = lines.select(F.concat(folder_of("path"), F.lit(f"/{file_name}")).alias("path"))
    write_parts(parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE), f"{store}/quarantine", "path", files)
    return write_parts(accepted_rows(parsed, file_name), f"{store}/{file_name.removesuffix('.dat')}", "path", files)


def load_quarantine(lines: DataFrame, store: str) -> DataFrame:
    """Write the rejected lines of all delivered files into ``<store>/quarantine`` and return them."""
    names = F.explode(F.array(*[F.lit(f"/{name}") for name in DELIVERED_FILES]))
    files = lines.select(folder_of("path").alias("folder")).distinct().select("folder", names.alias("name"))
    return write_parts(quarantine(lines), f"{store}/quarantine", "path", files.select(F.concat("folder", "name").alias("path")))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Type of each field position of every file, inferred from its text.

    A position is 'int' if every non-empty value is an optional '-' and digits
    within 32 bits, else 'bigint' within 64 bits, else 'double' if every value
    is a decimal number, else 'string'; 'string' when no value remains.
    """
    fields = lines.select("path", split_fields(strip_one_cr("line")).alias("_fields"))
    values = fields.select("path", F.posexplode("_fields").alias("position", "value")).where(F.col("value") != "")
    v = F.col("value")
    per_position = values.groupBy("path", "position").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.bool_and(is_integer_text(v, "int")).alias("_int"),
        F.bool_and(is_integer_text(v, "bigint")).alias("_bigint"),
        F.bool_and(is_decimal_text(v)).alias("_double"),
    )
    widths = fields.groupBy("path").agg(F.max(F.size("_fields")).alias("_width"))
    positions = widths.select("path", F.explode(F.sequence(F.lit(0), F.col("_width") - 1)).alias("position"))
    joined = positions.join(per_position, ["path", "position"], "left")
    inferred = (
        F.when(F.col("n_values").isNull(), F.lit("string"))
        .when(F.col("_int"), F.lit("int"))
        .when(F.col("_bigint"), F.lit("bigint"))
        .when(F.col("_double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return joined.select(
        "path",
        F.col("position").cast("int"),
        inferred.alias("inferred_type"),
        F.coalesce(F.col("n_values"), F.lit(0).cast("long")).alias("n_values"),
    )


def _lines_with_types(lines: DataFrame) -> DataFrame:
    """(path, line_no, fields, types) of every line that is not blank, with the inferred types of its file."""
    by_position = F.array_sort(F.collect_list(F.struct("position", "inferred_type")))
    types = infer_column_types(lines).groupBy("path").agg(by_position.getField("inferred_type").alias("types"))
    body = strip_one_cr("line")
    fields = lines.where(~is_blank(body)).select("path", "line_no", split_fields(body).alias("fields"))
    return split_join(fields, types, "path")


def load_delivered_inferred(lines: DataFrame) -> DataFrame:
    """Every field of every delivered file, read as the type that its file's own values suggest.

    One row per line and position; the value stands in the column of its type.
    Empty and missing fields are null, and no line is rejected.
    """
    cells = _lines_with_types(lines).select(
        "path", "line_no", "fields", F.posexplode("types").alias("position", "inferred_type")
    )
    kind = F.col("inferred_type")
    value = F.nullif(F.get("fields", F.col("position")), F.lit(""))
    return cells.select(
        "path",
        "line_no",
        "position",
        "inferred_type",
        F.when(kind.isin("int", "bigint"), value.try_cast("bigint")).alias("int_value"),
        F.when(kind == "double", value.try_cast("double")).alias("double_value"),
        F.when(kind == "string", value).alias("string_value"),
    )


def write_inferred(lines: DataFrame, out_dir: str, parallel: int = 8) -> list[str]:
    """Write each delivered file as a table ``<out_dir>/<path>`` with a column of the inferred type per position.

    Lines are first dealt into one partition per file, so each table reads
    only its own lines; several are written at once. A file that is written
    again replaces its earlier table. Returns the folders of the tables.
    """
    spark = lines.sparkSession
    dealt = scratch_path(spark, "inferred")
    _lines_with_types(lines).withColumn("file", F.col("path")).write.partitionBy("file").parquet(dealt)
    held = spark.read.schema(
        "path string, line_no bigint, fields array<string>, types array<string>, file string"
    ).parquet(dealt)

    def write(row: Row) -> str:
        columns = [
            F.nullif(F.get("fields", F.lit(i)), F.lit("")).try_cast(kind).alias(f"_c{i}") for i, kind in enumerate(row["types"])
        ]
        path = f"{out_dir.rstrip('/')}/{row['file']}"
        write_run(held.where(F.col("file") == row["file"]).select("line_no", *columns), path)
        return newest_run(spark, path)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(write, held.groupBy("file").agg(F.first("types").alias("types")).toLocalIterator()))


def delivered_tables(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed ratings, users and movies of every delivery, each with its folder."""
    def with_folder(df: DataFrame) -> DataFrame:
        return df.withColumn("folder", folder_of("path")).drop("path", "line_no")

    return (
        with_folder(load_delivered_ratings(lines)),
        with_folder(load_delivered_users(lines)),
        with_folder(load_delivered_movies(lines)),
    )


def report_suite_from_delivery(lines: DataFrame, k: int = suite.DEFAULT_K, share: bool = True) -> DataFrame:
    """The report suite for every delivered folder, labelled by folder; folders never mix.

    With ``share`` the per-movie profile of all folders is checkpointed, so
    the lines are parsed and the ratings aggregated once for all outputs.
    """
    ratings, users, movies = delivered_tables(lines)
    profile = suite.movie_profile(ratings, users, scope=SUITE_SCOPE)
    if share:
        profile = materialise(profile)
    reports = suite.suite_from_profile(profile, movies, k, scope=SUITE_SCOPE)
    return reports.select("folder", *suite.SUITE_COLUMNS)


def write_delivery_reports(reports: DataFrame, out_dir: str) -> list[str]:
    """Write each folder's 24 single-file CSV outputs under ``<out_dir>/<folder>/``.

    ``reports`` is first dealt into one partition per folder, so each small
    write reads only the ranked rows of its own delivery. Folders are the unit
    of delivery; the folder list is one row per delivery.
    """
    spark = reports.sparkSession
    dealt = scratch_path(spark, "dealt_reports")
    # By hash, as a folder's name may be empty, which a partition's name can't be.
    reports.repartition("folder").withColumn("part", F.xxhash64("folder")).write.partitionBy("part").parquet(dealt)
    ranked = spark.read.schema(T.StructType([*reports.schema, T.StructField("part", T.LongType())])).parquet(dealt)
    folders = [r[0] for r in ranked.select("folder").distinct().orderBy("folder").collect()]
    writes = []
    for folder in folders:
        part = ranked.where((F.col("part") == F.xxhash64(F.lit(folder))) & (F.col("folder") == F.lit(folder)))
        writes += suite.suite_writes(part, f"{out_dir.rstrip('/')}/{folder}")
    return suite.run_writes(writes)


def infer_file_types(spark: SparkSession, path: str) -> DataFrame:
    """Inferred type of each field position of the '::' text files at ``path``."""
    return infer_column_types(read_lines(spark, path))
