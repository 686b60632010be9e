"""Run logged statements again, each against its own date and location partition.

A statement such as ``SELECT * FROM ledger_entries WHERE business_date =
'2026-08-02' AND business_group_location = 'WEST_YARD'`` is re-run with the
tables it may read scoped to that date and location, the partition it was
written for. The date and location come from the statement's quoted equality
literals; a statement without one of them is not scoped on that column.

Statements are SQL text, so Spark plans them on the driver. The work is kept
off the driver otherwise:

* scopes and table references are computed by Spark over the whole log;
* a statement that names a table outside the given set fails without being
  planned or sent to the driver, and so does a command if only outcomes are wanted;
* plain statements that differ only in comments and in the date and location they
  ask for are planned once, as a lateral join of their scopes to the statement;
* those of them that also ask for the same date and location have the same result
  rows, which are found and stored once, as one answer, whoever asked and how often;
* the others reach the driver one partition at a time, sorted by scope, so the
  scoped views are registered once per scope;
* they are executed in batches, a union of up to ``batch``
  statements per job, and every result row is written as JSON (results differ
  in shape) by the executors into one output table;
* what fails together is re-run statement by statement, so a failure stays with
  its statement.

The output table has one row per result row and one row per failed statement
(``row_json`` NULL, ``error`` set); the rows of answers are in a table of their own.
A side table ``statements`` has the outcome of every statement, and its answer if it
has one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from opslens.plans.count_queries import error_text, strip_statement
from opslens.plans.querylog import query_partition_filters, references

RESULT_SCHEMA = StructType(
    [
        StructField("query_id", LongType()),
        StructField("scope_date", DateType()),
        StructField("scope_location", StringType()),
        StructField("row_json", StringType()),
        StructField("error", StringType()),
    ]
)

STATEMENT_SCHEMA = StructType(
    [
        StructField("query_id", LongType()),
        StructField("scope_date", DateType()),
        StructField("scope_location", StringType()),
        StructField("error", StringType()),
        StructField("answer", StringType()),
    ]
)


def spread(log: DataFrame) -> DataFrame:
    """``log`` dealt over all tasks by statement: reading a statement takes longer than moving it, and logs are small files."""
    return log.repartition(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")), "query_id")


def statement_scopes(log: DataFrame) -> DataFrame:
    """``(query_id, statement_text, date_text, location, tables)`` for every logged statement."""
    log = spread(log.select("query_id", "statement_text"))
    filters = query_partition_filters(log)
    tables = references(log).groupBy("query_id").agg(F.collect_set(F.lower("table_name")).alias("tables"))
    return (
        log.select("query_id", "statement_text")
        .join(filters, "query_id", "left")
        .join(tables, "query_id", "left")
        .select(
            "query_id",
            "statement_text",
            F.col("business_date").alias("date_text"),
            F.col("business_group_location").alias("location"),
            F.coalesce("tables", F.array().cast("array<string>")).alias("tables"),
        )
    )


# A comment, or a literal, which is kept.
_COMMENT = r"(?s)('[^']*+')|--[^\r\n]*+|/\*.*?\*/"
# One SELECT without brackets or other quotes; literals come only after its WHERE.
_PLAIN = r"""(?is)^select\s(?:(?!\bselect\b)[^'"`\\(){}])*+$"""
_DATE_MARK, _LOCATION_MARK = "stored_scope._scope_text", "stored_scope._scope_location"


def shared_text(text: Column, date_text: Column, location: Column) -> Column:
    """The statement without comments, reading its date and location from the columns of ``stored_scope``.

    NULL when the statement is not plain enough to be sure that only the rows it asks for
    depend on those two literals.
    """
    bare = F.btrim(F.regexp_replace(text, _COMMENT, "$1 "), F.lit(" \t\r\n;"))
    head, asks = F.regexp_extract(bare, r"(?s)^[^']*", 0), F.lit(True)
    for column, value, mark in (("business_date", date_text, _DATE_MARK), ("business_group_location", location, _LOCATION_MARK)):
        literal = F.concat(F.lit(rf"(?i)(\b{column}\s*=\s*)'"), value, F.lit("'"))
        bare = F.when(value.isNull(), bare).otherwise(F.regexp_replace(bare, literal, F.lit(f"$1{mark}")))
        asks = asks & (value.isNull() | bare.contains(mark))  # the value may stand in a comment only
    # A literal that is left over keeps its quotes, so the statement is not plain.
    return F.when(asks & head.rlike(r"(?i)\swhere\s") & bare.rlike(_PLAIN) & ~bare.rlike(r"--|/\*"), bare)


# Statements that begin so change something and return no rows; they cannot be subqueries.
_COMMANDS = r"(?i)^(alter|create|delete|drop|insert|merge|truncate|update)\s"


def command(text: Column) -> Column:
    """The first word of a statement that is a command, after its comments; NULL for others."""
    bare = F.btrim(F.regexp_replace(text, _COMMENT, "$1 "), F.lit(" \t\r\n"))
    return F.nullif(F.upper(F.regexp_extract(bare, _COMMANDS, 1)), F.lit(""))


def calendar_date(text: Column) -> Column:
    """The date of ``2026-08-02`` or ``20260802``; NULL for other texts and for days that do not exist."""
    parts = r"^(?!0000)(\d{4})(-?)(\d\d)\2(\d\d)$"
    return F.when(text.rlike(parts), F.regexp_replace(text, parts, "$1-$3-$4").try_cast("date"))


def _as_date(text: str | None) -> tuple[bool, dt.date | None]:
    """``(has_date, date)``; a literal that is no calendar date scopes to no rows."""
    if text is None:
        return False, None
    try:
        return True, dt.date.fromisoformat(text)
    except ValueError:
        return True, None


def scope_table(df: DataFrame, date_text: str | None, location: str | None, date_column: str, location_column: str):
    """The rows of ``df`` in one date and location; a column the table lacks is not scoped."""
    has_date, day = _as_date(date_text)
    if has_date and date_column in df.columns:
        df = df.where(F.col(date_column) == F.lit(day)) if day is not None else df.where(F.lit(False))
    if location is not None and location_column in df.columns:
        df = df.where(F.col(location_column) == F.lit(location))
    return df


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def json_rows_sql(text: str, query_id: int, day: dt.date | None, location: str | None) -> str:
    """The statement as a subquery whose every result row becomes one JSON object.

    ``struct(*)`` takes the columns by position, so repeated column names survive.
    Stored commands (INSERT, DROP, ...) cannot be subqueries and fail to parse.
    """
    return (
        f"SELECT CAST({int(query_id)} AS BIGINT) AS query_id, "
        f"CAST({_sql_literal(day)} AS DATE) AS scope_date, "
        f"CAST({_sql_literal(location)} AS STRING) AS scope_location, "
        f"to_json(struct(*)) AS row_json, CAST(NULL AS STRING) AS error "
        f"FROM (\n{strip_statement(text)}\n) stored_query"
    )


def shared_rows_sql(text: str, scopes: str, tables: dict[str, tuple[str, DataFrame]], columns: dict[str, str]) -> str:
    """All answers of one shared text as one query: each row of view ``scopes`` joined to its own result rows.

    ``tables`` maps the names the text may read to a view of the whole table, of which
    the text sees the rows where ``columns`` equal those of its scope.
    """
    scoped = []
    for name, (view, df) in tables.items():
        same = [f"{column} = stored_scope.{wanted}" for column, wanted in columns.items() if column in df.columns]
        scoped.append(f"`{name}` AS (SELECT * FROM {view} WHERE {' AND '.join(same) or 'true'})")
    return (
        "SELECT stored_scope._scope_answer AS answer, stored_rows.row_json "
        f"FROM {scopes} stored_scope, LATERAL (SELECT to_json(struct(*)) AS row_json "
        f"FROM (WITH {', '.join(scoped)}\n{text}\n) stored_query) stored_rows"
    )


def _write_batch(frames: list[tuple[int, DataFrame]], out: str, errors: dict[int, str]) -> None:
    union = frames[0][1]
    for _, df in frames[1:]:
        union = union.unionByName(df)
    try:
        union.write.mode("append").parquet(out)
        return
    except Exception:
        pass
    # One statement failed at run time: write the others one by one.
    for query_id, df in frames:
        try:
            df.write.mode("append").parquet(out)
        except Exception as exc:
            errors[query_id] = error_text(exc)


def _run_shared(
    spark: SparkSession, scopes: DataFrame, known: dict[str, DataFrame], answers: str, columns: dict[str, str]
) -> list[str]:
    """Write the result rows of each answer to statements that share a text; return the texts that ran without an error."""
    prefix, done = f"stored_{uuid.uuid4().hex}", []
    views = {name: (f"{prefix}_{i}", df) for i, (name, df) in enumerate(known.items())}
    marks = {"_scope_date": _DATE_MARK, "_scope_location": _LOCATION_MARK}
    try:
        for view, df in views.values():
            df.createOrReplaceTempView(view)
        for r in scopes.where(F.col("shared").isNotNull()).groupBy("shared").count().where("count > 1").toLocalIterator():
            asked = scopes.where(F.col("shared") == r["shared"]).select(
                "answer", "scope_date", "date_text", "location"
            ).distinct()
            asked.toDF("_scope_answer", "_scope_date", "_scope_text", "_scope_location").createOrReplaceTempView(f"{prefix}_scopes")
            used = {column: wanted for column, wanted in columns.items() if marks[wanted] in r["shared"]}
            try:
                spark.sql(shared_rows_sql(r["shared"], f"{prefix}_scopes", views, used)).write.mode("append").parquet(answers)
                done.append(r["shared"])
            except Exception:
                continue  # its statements are run one by one
    finally:
        for view in [*(view for view, _ in views.values()), f"{prefix}_scopes"]:
            spark.catalog.dropTempView(view)
    return done


def run_scoped_queries(
    spark: SparkSession,
    log: DataFrame,
    tables: dict[str, DataFrame],
    out: str,
    date_column: str = "business_date",
    location_column: str = "business_group_location",
    batch: int = 128,
    brief: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Run every statement of ``log`` over its scoped ``tables``; write and return ``(results, statements)``.

    ``tables`` maps the names statements may read to their DataFrames. Results
    go to ``<out>/results`` and ``<out>/answers``, statement outcomes to ``<out>/statements``.
    The returned results repeat an answer for each of its statements. ``brief`` is for
    callers that count outcomes: results have an answer once, under its ``answer`` instead
    of a ``query_id``, and commands fail with a short error instead of the parser's. The driver holds at most one batch of statements: their outcomes are appended
    to the two tables whenever a batch is written.
    """
    known = {name.lower(): df for name, df in tables.items()}
    results, answers, statements = f"{out}/results", f"{out}/answers", f"{out}/statements"
    spark.createDataFrame([], RESULT_SCHEMA).write.mode("overwrite").parquet(results)
    spark.createDataFrame([], "answer string, row_json string").write.mode("overwrite").parquet(answers)
    spark.createDataFrame([], STATEMENT_SCHEMA).write.mode("overwrite").parquet(statements)

    missing = F.array_sort(F.array_except("tables", F.array(*(F.lit(name) for name in known)).cast("array<string>")))
    error = F.when(F.col("statement_text").isNull(), "statement is NULL").when(
        F.size(missing) > 0, F.concat(F.lit("table or view not found: "), F.array_join(missing, ", "))
    )
    if brief:
        error = F.coalesce(error, F.concat(F.lit("not a query: "), command(F.col("statement_text"))))
    day = calendar_date(F.col("date_text"))
    shared = F.when(
        error.isNull() & F.col("query_id").isNotNull() & (F.col("date_text").isNull() | day.isNotNull())
        & F.coalesce("date_text", "location").isNotNull(),
        shared_text(F.col("statement_text"), F.col("date_text"), F.col("location")),
    )
    answer = F.when(F.col("shared").isNotNull(), F.md5(F.to_json(F.struct("shared", "date_text", "location"))))
    asked = statement_scopes(log).select("*", day.alias("scope_date"), error.alias("error"), shared.alias("shared"))
    asked.withColumn("answer", answer).write.mode("overwrite").parquet(f"{out}/scopes")
    scopes = spark.read.parquet(f"{out}/scopes")
    outcome = scopes.select("query_id", "scope_date", F.col("location").alias("scope_location"), "error", "answer", "shared")
    failed_early = outcome.where(F.col("error").isNotNull()).drop("shared")
    failed_early.withColumn("row_json", F.lit(None).cast("string")).select(RESULT_SCHEMA.names).write.mode("append").parquet(results)
    failed_early.write.mode("append").parquet(statements)

    done = _run_shared(spark, scopes, known, answers, {date_column: "_scope_date", location_column: "_scope_location"})
    together = F.coalesce(F.col("shared").isin(done), F.lit(False))
    outcome.where(together).drop("shared").write.mode("append").parquet(statements)
    single = scopes.where(F.col("error").isNull() & ~together)

    outcomes: list[tuple] = []
    errors: dict[int, str] = {}
    pending: list[tuple[int, DataFrame]] = []
    scope = None

    def flush() -> None:
        if pending:
            _write_batch(pending, results, errors)
            pending.clear()
        failed = [(qid, day, loc, None, errors[qid]) for qid, day, loc in outcomes if qid in errors]
        if failed:
            spark.createDataFrame(failed, RESULT_SCHEMA).write.mode("append").parquet(results)
        if outcomes:
            rows = [(qid, day, loc, errors.get(qid), None) for qid, day, loc in outcomes]
            spark.createDataFrame(rows, STATEMENT_SCHEMA).write.mode("append").parquet(statements)
        outcomes.clear()
        errors.clear()

    # Statements name the tables themselves, so their views are replaced for each scope and put back at the end.
    before = {name: spark.table(name) for name in known if spark.catalog.tableExists(name)}
    ordered = single.select("query_id", "statement_text", "date_text", "location").orderBy("date_text", "location", "query_id")
    try:
        for r in ordered.toLocalIterator(prefetchPartitions=True):
            query_id, text = r["query_id"], r["statement_text"]
            day = _as_date(r["date_text"])[1]
            outcomes.append((query_id, day, r["location"]))
            if scope != (r["date_text"], r["location"]):
                scope = (r["date_text"], r["location"])
                for name, df in known.items():
                    scoped = scope_table(df, r["date_text"], r["location"], date_column, location_column)
                    scoped.createOrReplaceTempView(name)
            try:
                pending.append((query_id, spark.sql(json_rows_sql(text, query_id, day, r["location"]))))
            except Exception as exc:
                errors[query_id] = error_text(exc)
            if len(pending) >= batch or len(outcomes) >= 16 * batch:
                flush()
        flush()
    finally:
        for name in known:
            spark.catalog.dropTempView(name)
            if name in before:
                before[name].createOrReplaceTempView(name)
    own, common, outcome = spark.read.parquet(results), spark.read.parquet(answers), spark.read.parquet(statements)
    if not brief:
        common = outcome.where(F.col("answer").isNotNull()).join(common, "answer").select(RESULT_SCHEMA.names)
    return own.unionByName(common, allowMissingColumns=True), outcome


def statement_outcome_summary(log: DataFrame, statements: DataFrame, results: DataFrame) -> DataFrame:
    """Per user and table read: statements re-run, how many succeeded, failed and returned rows.

    ``statements`` and ``results`` are the two outputs of ``run_scoped_queries``.
    Result rows are counted per statement first (partial aggregation, so a
    statement with a huge result costs one row per task), then joined to the
    statement's user and tables. Brief results are counted once
    for all statements with the same answer. A statement reading no recognised
    table is counted under table ``(none)``.
    """
    rows = results.where(F.col("error").isNull())
    if "answer" in results.columns:
        counted = rows.groupBy("query_id", "answer").agg(F.count(F.lit(1)).alias("result_rows"))
        answered = statements.select("query_id", "answer").join(counted.drop("query_id"), "answer")
        rows = counted.where(F.col("answer").isNull()).unionByName(answered).groupBy("query_id").agg(F.sum("result_rows").alias("result_rows"))
    else:
        rows = rows.groupBy("query_id").agg(F.count(F.lit(1)).alias("result_rows"))
    tables = references(spread(log.select("query_id", "statement_text"))).select("query_id", F.lower("table_name").alias("table_name")).distinct()
    per_statement = (
        statements.select("query_id", "error")
        .join(log.select("query_id", "user_name"), "query_id", "left")
        .join(tables, "query_id", "left")
        .join(rows, "query_id", "left")
        .select(
            "query_id",
            "user_name",
            F.coalesce("table_name", F.lit("(none)")).alias("table_name"),
            F.col("error").isNull().alias("_ok"),
            F.coalesce("result_rows", F.lit(0)).alias("result_rows"),
        )
    )
    return per_statement.groupBy("user_name", "table_name").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_if("_ok").alias("succeeded"),
        F.count_if(~F.col("_ok")).alias("failed"),
        F.count_if(F.col("_ok") & (F.col("result_rows") > 0)).alias("with_rows"),
        F.sum("result_rows").cast("bigint").alias("result_rows"),
    )
