"""Name-to-age lookups: ``person_ages`` (seq, name, age) and ``name_probes`` (seq, name).

``person_ages`` is reduced to one entry per name, the row with the largest ``seq``
winning (a later entry supersedes an earlier one, even with a null or odd age). Probes
are enriched with one output row each. The age table is small and does not grow with
the probes, but its size is still checked before it is broadcast; beyond the limit the
lookup is a shuffle join whose skewed probe partitions adaptive execution splits.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
``person_ages`` and ``name_probes``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.report import name_value_label
from streamlens.functions.text import WHITE_SPACE, name_match_form
from streamlens.operators.lookup import latest_by_key, lookup, sized_for_broadcast
from streamlens.session import ship_to_executors
from streamlens.sources.tables import AGES_SCHEMA, PROBES_SCHEMA, read_table
from streamlens.streaming.paths import fresh_dir
from streamlens.streaming.sinks import write_text


def latest_ages(ages: DataFrame) -> DataFrame:
    """One row per non-null name as stored: name, age, seq of the largest seq."""
    return latest_by_key(ages, "name", "seq", ["age"]).select("name", "age", "seq")


def latest_age_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest age of every distinct non-null name: name, age, seq."""
    return latest_ages(read_table(spark, tables_dir, "person_ages"))


def enrich_probes(probes: DataFrame, ages: DataFrame) -> DataFrame:
    """Every probe with the latest age of the exactly equal name: seq, name, age."""
    table = latest_ages(ages).select("name", "age")
    return lookup(probes.select("seq", "name"), table, "name", "left").select("seq", "name", "age")


def broadcast_age_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every probe with the latest age of its exact name (null when none): seq, name, age."""
    return enrich_probes(read_table(spark, tables_dir, "name_probes"), read_table(spark, tables_dir, "person_ages"))


def lookup_miss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null probe names with no exactly equal entry, and how often each was probed."""
    probes = read_table(spark, tables_dir, "name_probes").filter(F.col("name").isNotNull())
    names = read_table(spark, tables_dir, "person_ages").filter(F.col("name").isNotNull()).select("name").distinct()
    misses = probes.join(sized_for_broadcast(names), "name", "left_anti")
    return misses.groupBy("name").agg(F.count(F.lit(1)).alias("probes"))


def normalized_age_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every probe with the latest age among entries whose name has the same match form
    (surrounding white space removed, NFC, lower case): seq, name, age."""
    ship_to_executors(spark)
    ages = read_table(spark, tables_dir, "person_ages").withColumn("form", name_match_form("name"))
    table = latest_by_key(ages, "form", "seq", ["age"]).select("form", "age")
    probes = read_table(spark, tables_dir, "name_probes").withColumn("form", name_match_form("name"))
    return lookup(probes, table, "form", "left").select("seq", "name", "age")


def age_lookup_job(spark: SparkSession, ages_path: str, probes_path: str, output_path: str) -> DataFrame:
    """Latest age per name, joined to every probe, rendered as ``name,age`` lines.

    Writes the label lines as text files to ``output_path`` (a new folder) and returns
    seq, name, age, label.
    """
    ages = spark.read.schema(AGES_SCHEMA).parquet(ages_path)
    probes = spark.read.schema(PROBES_SCHEMA).parquet(probes_path)
    out = enrich_probes(probes, ages).withColumn("label", name_value_label("name", "age"))
    write_text(out, output_path, "label")
    return out


def age_lookup_labels(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """:func:`age_lookup_job` over the tables in ``tables_dir``."""
    return age_lookup_job(
        spark,
        os.path.join(tables_dir, "person_ages.parquet"),
        os.path.join(tables_dir, "name_probes.parquet"),
        output_path or fresh_dir(spark, "age_labels"),
    )


# --- keyed upsert -----------------------------------------------------------------------------


def _versions(spark: SparkSession, target: str) -> list[int]:
    """Committed snapshot numbers of an age table, oldest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_age_table(spark: SparkSession, target: str) -> DataFrame:
    """The current snapshot of a keyed age table (empty when none was written)."""
    versions = _versions(spark, target)
    if not versions:
        return spark.createDataFrame([], "name string, age int, seq bigint")
    return spark.read.schema("name string, age int, seq bigint").parquet(f"{target.rstrip('/')}/v={versions[-1]}")


def merge_ages(spark: SparkSession, updates: DataFrame, target: str) -> DataFrame:
    """Upsert ``updates`` (seq, name, age) into the age table at ``target`` by name.

    A row replaces the stored entry only when its ``seq`` is larger; new names are
    inserted; null names are skipped. The merged table is written as a new snapshot
    ``v=<n+1>`` next to the old one, and readers take the newest committed snapshot, so
    a failed merge leaves the table as it was and merging the same input again changes
    nothing.
    """
    current = read_age_table(spark, target)
    incoming = updates.select("name", "age", "seq")
    merged = latest_by_key(current.unionByName(incoming), "name", "seq", ["age"]).select("name", "age", "seq")
    versions = _versions(spark, target)
    nxt = (versions[-1] + 1) if versions else 1
    merged.write.mode("overwrite").parquet(f"{target.rstrip('/')}/v={nxt}")
    return read_age_table(spark, target)


def age_table_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge ``person_ages`` into a keyed age table, then merge it again (a rerun) and
    return the final table: name, age, seq."""
    table = target or fresh_dir(spark, "age_table")
    ages = read_table(spark, tables_dir, "person_ages")
    merge_ages(spark, ages, table)
    return merge_ages(spark, ages, table)


# --- DuckDB statements of the same results -------------------------------------------------

_LATEST = """
SELECT name, age, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS rn FROM person_ages WHERE name IS NOT NULL)
WHERE rn = 1
"""

_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITE_SPACE) + "]"


def _form(column: str) -> str:
    """DuckDB match form of a name column: trimmed of white space, NFC, lower case."""
    return f"lower(nfc_normalize(regexp_replace({column}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')))"


LATEST_AGE_PER_NAME_SQL = _LATEST

AGE_TABLE_UPSERT_SQL = _LATEST

BROADCAST_AGE_LOOKUP_SQL = f"SELECT p.seq, p.name, l.age FROM name_probes p LEFT JOIN ({_LATEST}) l ON p.name = l.name"

AGE_LOOKUP_LABELS_SQL = f"""
SELECT p.seq, p.name, l.age, coalesce(p.name, 'null') || ',' || coalesce(CAST(l.age AS VARCHAR), 'null') AS label
FROM name_probes p LEFT JOIN ({_LATEST}) l ON p.name = l.name
"""

LOOKUP_MISS_REPORT_SQL = """
SELECT name, count(*) AS probes FROM name_probes
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM person_ages WHERE name IS NOT NULL)
GROUP BY name
"""

NORMALIZED_AGE_LOOKUP_SQL = f"""
WITH a AS (SELECT {_form("name")} AS form, age, seq FROM person_ages WHERE name IS NOT NULL),
     l AS (SELECT form, age FROM (SELECT *, row_number() OVER (PARTITION BY form ORDER BY seq DESC) AS rn FROM a) WHERE rn = 1)
SELECT p.seq, p.name, l.age FROM name_probes p LEFT JOIN l ON {_form("p.name")} = l.form
"""
