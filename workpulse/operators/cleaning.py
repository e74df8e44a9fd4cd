"""Cleaning of the raw task export.

Order matters and follows the export's semantics: exact repeats are dropped
first, on raw text, then numbers are parsed and filled with the exact median
of the de-duplicated rows, the delay flag is mapped (and back-filled from the
filled minutes), text columns get ``Unknown`` and times are parsed.

Scale notes: de-duplication shuffles one hash per row; whole rows move only where
their hash occurs again. The four numeric-column flags and the four medians are small
eager aggregate jobs whose results enter the plan as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.functions.membership import mark_possible_members
from workpulse.functions.stats import exact_medians
from workpulse.functions.text import delay_flag_value, is_number, parse_number, parse_time
from workpulse.schema import CATEGORICAL_COLUMNS, LINEAGE_COLUMNS, NUMERIC_COLUMNS, TASK_COLUMNS, TIME_COLUMNS, UNKNOWN
from workpulse.sources.sinks import stored


def numeric_columns_as_numbers(raw: DataFrame) -> dict[str, bool]:
    """Per numeric column: do all its non-null values parse as numbers?

    One small aggregate job; its four booleans decide how de-duplication
    compares each numeric column.
    """
    row = raw.agg(
        *[F.coalesce(F.bool_and(F.col(c).isNull() | is_number(F.col(c))), F.lit(False)).alias(c) for c in NUMERIC_COLUMNS]
    ).first()
    return {c: bool(row[c]) for c in NUMERIC_COLUMNS}


def drop_duplicate_rows(raw: DataFrame, as_numbers: dict[str, bool] | None = None) -> DataFrame:
    """Drop exact repeats over every column, before any cleaning.

    Text compares exactly (case and spaces count), NULL equals NULL. A
    numeric column whose non-null values all parse compares as numbers, so
    ``10`` and ``10.0`` are repeats; a column holding junk compares as text.
    One row per group of repeats, with its values as stored.

    Rows are first counted by a hash of the compared values. A row whose hash is its own has no
    repeat and stays where it is; only the others are compared in full.
    """
    if as_numbers is None:
        as_numbers = numeric_columns_as_numbers(raw)
    # "+ 0.0" folds -0.0 into 0.0 so equal numbers share one key.
    numbers = {f"__num_{c}": parse_number(F.col(c)) + F.lit(0.0) for c in NUMERIC_COLUMNS if as_numbers[c]}
    key_columns = [c for c in raw.columns if not as_numbers.get(c)] + list(numbers)
    keyed = raw.withColumns(numbers).withColumn("__hash", F.xxhash64(*key_columns))
    shared = keyed.groupBy("__hash").agg(F.count("*").alias("rows")).where("rows > 1").select("__hash")
    marked = mark_possible_members(keyed, stored(shared, "shared-hashes"), "__hash", "__possible")
    distinct = marked.where("__possible").dropDuplicates(key_columns)
    return marked.where("not __possible").select(*raw.columns).unionByName(distinct.select(*raw.columns))


def column_medians(dedup: DataFrame) -> DataFrame:
    """Fill-in value per numeric column: exact, interpolated median of the values that parse (0 if none)."""
    counts = dedup.agg(*[F.count(parse_number(F.col(c))).alias(c) for c in NUMERIC_COLUMNS]).first()
    rows = [(c, median, counts[c]) for c, median in fill_values(dedup).items()]
    return dedup.sparkSession.createDataFrame(rows, "column_name string, median double, non_missing long")


def fill_values(dedup: DataFrame) -> dict[str, float]:
    """The four medians as numbers. The texts are parsed once, since medians take several passes."""
    numbers = stored(dedup.select(*[parse_number(F.col(c)).alias(c) for c in NUMERIC_COLUMNS]), "task-numbers")
    medians = exact_medians(numbers, NUMERIC_COLUMNS)
    return {c: median or 0.0 for c, median in medians.items()}


def clean_deduplicated(dedup: DataFrame, medians: dict[str, float] | None = None) -> DataFrame:
    """Type and fill rows that are already free of exact repeats.

    Numbers are parsed and filled with the medians (of ``dedup`` unless
    given), the flag is mapped and back-filled with Actual > Estimated on the
    filled values, missing text becomes ``Unknown``, times are parsed.
    Columns beyond the fifteen keep their place after them.
    """
    if medians is None:
        medians = fill_values(dedup)
    extras = [c for c in dedup.columns if c not in TASK_COLUMNS]
    numbers = dedup.select(
        *[c for c in dedup.columns if c not in NUMERIC_COLUMNS],
        *[F.coalesce(parse_number(F.col(c)), F.lit(medians[c])).alias(c) for c in NUMERIC_COLUMNS],
    )
    backfill = F.when(F.col("Actual_Time_Minutes") > F.col("Estimated_Time_Minutes"), F.lit(1.0)).otherwise(F.lit(0.0))
    typed: dict[str, Column] = {}
    for c in TASK_COLUMNS:
        if c in NUMERIC_COLUMNS:
            typed[c] = F.col(c)
        elif c in TIME_COLUMNS:
            typed[c] = parse_time(F.col(c))
        elif c == "Delay_Flag":
            typed[c] = F.coalesce(delay_flag_value(F.col(c)), backfill)
        else:
            typed[c] = F.coalesce(F.col(c), F.lit(UNKNOWN))
    return numbers.select(*[typed[c].alias(c) for c in TASK_COLUMNS], *extras)


def clean_tasks(raw: DataFrame) -> DataFrame:
    """The clean typed task table from ``load_tasks`` output: one row per distinct raw row."""
    return clean_deduplicated(stored(drop_duplicate_rows(raw), "distinct-tasks"))


def delay_flag_spellings(raw: DataFrame) -> DataFrame:
    """Each distinct non-null raw flag text, its mapped value and how often it occurs."""
    return (
        raw.where(F.col("Delay_Flag").isNotNull())
        .groupBy(F.col("Delay_Flag").alias("raw_flag"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_flag", delay_flag_value(F.col("raw_flag")).alias("flag_value"), "rows")
    )


def time_spellings(raw: DataFrame) -> DataFrame:
    """Each distinct non-null text of either time column, its parsed value and occurrences across both."""
    both = raw.select(F.explode(F.array(*[F.col(c) for c in TIME_COLUMNS])).alias("raw_time"))
    return (
        both.where(F.col("raw_time").isNotNull())
        .groupBy("raw_time")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_time", parse_time(F.col("raw_time")).alias("parsed"), "rows")
    )


def unparseable_values(dedup: DataFrame) -> DataFrame:
    """Raw values cleaning could not read and replaced, with the rows holding each.

    Junk numbers, times outside the accepted layout and flags that map to
    NULL. Input is the de-duplicated raw table.
    """
    checks = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), (~is_number(F.col(c))).alias("bad")) for c in NUMERIC_COLUMNS]
    checks += [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), parse_time(F.col(c)).isNull().alias("bad")) for c in TIME_COLUMNS]
    checks.append(
        F.struct(F.lit("Delay_Flag").alias("column_name"), F.col("Delay_Flag").alias("raw_value"), delay_flag_value(F.col("Delay_Flag")).isNull().alias("bad"))
    )
    cells = dedup.select(F.inline(F.array(*checks)))
    return (
        cells.where(F.col("raw_value").isNotNull() & F.col("bad"))
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def column_types(df: DataFrame) -> DataFrame:
    """Name and Spark simple type of each column, position from 1."""
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
        ]
    )
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, schema)


CLEAN_OUTPUT_COLUMNS = TASK_COLUMNS + LINEAGE_COLUMNS


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each cleaning query returns.
# Tests run it over the same tables registered as views and compare.
# ---------------------------------------------------------------------------

def _sql_text_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _build_cleaning_sql():
    from workpulse.functions.text import (
        DELAYED_SPELLINGS,
        MISSING_TOKENS,
        NUMBER_PATTERN,
        ON_TIME_SPELLINGS,
        OUTER_SPACE_PATTERN,
        TIME_PATTERN,
    )

    def strip(x: str) -> str:
        return f"regexp_replace({x}, '{OUTER_SPACE_PATTERN}', '', 'g')"

    def is_num(x: str) -> str:
        return f"regexp_full_match({strip(x)}, '{NUMBER_PATTERN}')"

    def num(x: str) -> str:
        return f"CASE WHEN {is_num(x)} THEN TRY_CAST({strip(x)} AS DOUBLE) END"

    def flag(x: str) -> str:
        s = f"lower({strip(x)})"
        return (
            f"CASE WHEN {s} IN ({_sql_text_list(DELAYED_SPELLINGS)}) THEN CAST(1 AS DOUBLE) "
            f"WHEN {s} IN ({_sql_text_list(ON_TIME_SPELLINGS)}) THEN CAST(0 AS DOUBLE) "
            f"WHEN regexp_full_match({s}, '{NUMBER_PATTERN}') THEN CASE WHEN TRY_CAST({s} AS DOUBLE) > 0 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END END"
        )

    def ts(x: str) -> str:
        return f"CASE WHEN regexp_full_match({x}, '{TIME_PATTERN}') THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END"

    tokens = _sql_text_list(MISSING_TOKENS)

    def loaded(table: str, extras: list[str]) -> str:
        cols = ",\n  ".join(f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}" for c in TASK_COLUMNS)
        return f"SELECT\n  {cols},\n  {', '.join(extras)}\nFROM {table}"

    def dedup(table: str, extras: list[str]) -> str:
        flags = ", ".join(f"coalesce(bool_and({c} IS NULL OR {is_num(c)}), false) AS f_{c}" for c in NUMERIC_COLUMNS)
        keys = ", ".join(
            f"CASE WHEN f_{c} THEN {num(c)} + 0.0 END AS k_{c}, CASE WHEN NOT f_{c} THEN {c} END AS t_{c}" for c in NUMERIC_COLUMNS
        )
        plain = [c for c in TASK_COLUMNS if c not in NUMERIC_COLUMNS] + extras
        group = ", ".join(plain + [f"k_{c}" for c in NUMERIC_COLUMNS] + [f"t_{c}" for c in NUMERIC_COLUMNS])
        select = ", ".join(c if c not in NUMERIC_COLUMNS else f"any_value({c}) AS {c}" for c in TASK_COLUMNS + extras)
        return (
            f"WITH loaded AS ({loaded(table, extras)}),\n"
            f"flags AS (SELECT {flags} FROM loaded),\n"
            f"keyed AS (SELECT loaded.*, {keys} FROM loaded CROSS JOIN flags)\n"
            f"SELECT {select} FROM keyed GROUP BY {group}"
        )

    def medians(table: str, extras: list[str]) -> str:
        parts = " UNION ALL ".join(
            f"SELECT '{c}' AS column_name, coalesce(median({num(c)}), 0.0) AS median, count({num(c)}) AS non_missing FROM dedup"
            for c in NUMERIC_COLUMNS
        )
        return f"WITH dedup AS ({dedup(table, extras)})\n{parts}"

    def clean(table: str, extras: list[str]) -> str:
        parsed = ", ".join(f"{num(c)} AS n_{c}" for c in NUMERIC_COLUMNS)
        meds = ", ".join(f"coalesce(median(n_{c}), 0.0) AS m_{c}" for c in NUMERIC_COLUMNS)
        filled = {c: f"coalesce(n_{c}, m_{c})" for c in NUMERIC_COLUMNS}
        out = []
        for c in TASK_COLUMNS:
            if c in NUMERIC_COLUMNS:
                out.append(f"{filled[c]} AS {c}")
            elif c in TIME_COLUMNS:
                out.append(f"{ts(c)} AS {c}")
            elif c == "Delay_Flag":
                back = f"CASE WHEN {filled['Actual_Time_Minutes']} > {filled['Estimated_Time_Minutes']} THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END"
                out.append(f"coalesce({flag(c)}, {back}) AS {c}")
            else:
                out.append(f"coalesce({c}, 'Unknown') AS {c}")
        return (
            f"WITH dedup AS ({dedup(table, extras)}),\n"
            f"parsed AS (SELECT dedup.*, {parsed} FROM dedup),\n"
            f"med AS (SELECT {meds} FROM parsed)\n"
            f"SELECT {', '.join(out + extras)} FROM parsed CROSS JOIN med"
        )

    lineage = list(LINEAGE_COLUMNS)
    flag_sql = (
        f"WITH loaded AS ({loaded('task_log', lineage)})\n"
        f"SELECT Delay_Flag AS raw_flag, {flag('Delay_Flag')} AS flag_value, count(*) AS rows "
        f"FROM loaded WHERE Delay_Flag IS NOT NULL GROUP BY Delay_Flag"
    )
    time_sql = (
        f"WITH loaded AS ({loaded('task_log', lineage)}),\n"
        f"both_times AS (SELECT Task_Start_Time AS raw_time FROM loaded UNION ALL SELECT Task_End_Time FROM loaded)\n"
        f"SELECT raw_time, {ts('raw_time')} AS parsed, count(*) AS rows FROM both_times WHERE raw_time IS NOT NULL GROUP BY raw_time"
    )
    bad_parts = [f"SELECT '{c}' AS column_name, {c} AS raw_value FROM dedup WHERE {c} IS NOT NULL AND NOT {is_num(c)}" for c in NUMERIC_COLUMNS]
    bad_parts += [f"SELECT '{c}', {c} FROM dedup WHERE {c} IS NOT NULL AND ({ts(c)}) IS NULL" for c in TIME_COLUMNS]
    bad_parts.append(f"SELECT 'Delay_Flag', Delay_Flag FROM dedup WHERE Delay_Flag IS NOT NULL AND ({flag('Delay_Flag')}) IS NULL")
    bad_sql = (
        f"WITH dedup AS ({dedup('task_log', lineage)}),\n"
        f"bad AS ({' UNION ALL '.join(bad_parts)})\n"
        f"SELECT column_name, raw_value, count(*) AS rows FROM bad GROUP BY column_name, raw_value"
    )
    return {
        "loaded": loaded,
        "dedup": dedup,
        "medians": medians,
        "clean": clean,
        "flags": flag_sql,
        "times": time_sql,
        "unparseable": bad_sql,
    }


_SQL = _build_cleaning_sql()
LOADED_TASKS_SQL = _SQL["loaded"]("task_log", list(LINEAGE_COLUMNS))
DEDUPLICATED_TASKS_SQL = _SQL["dedup"]("task_log", list(LINEAGE_COLUMNS))
COLUMN_MEDIANS_SQL = _SQL["medians"]("task_log", list(LINEAGE_COLUMNS))
CLEAN_TASKS_SQL = _SQL["clean"]("task_log", list(LINEAGE_COLUMNS))
DELAY_FLAG_SPELLINGS_SQL = _SQL["flags"]
TIME_SPELLINGS_SQL = _SQL["times"]
UNPARSEABLE_VALUES_SQL = _SQL["unparseable"]
CLEAN_UPLOAD_SQL = _SQL["clean"]("task_upload", ["Comments", "Uploaded_At"])
