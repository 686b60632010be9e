"""Statements re-run on their own partition return the rows the same statement returns over the whole table."""

import json
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from compare import duckdb_rows
from opslens.plans import scoped
from opslens.sources.tables import scratch_path


def _ids(rows_json):
    return Counter(json.loads(r)["entry_id"] for r in rows_json)


def test_statements_run_on_their_own_partition(spark, tiny):
    ledger = spark.read.parquet(f"{tiny}/ledger_entries.parquet")
    busiest = (
        ledger.where(F.col("business_group_location").isNotNull())
        .groupBy("business_date", "business_group_location")
        .count()
        .orderBy(F.desc("count"), "business_date", "business_group_location")
        .first()
    )
    day, loc = busiest["business_date"].isoformat(), busiest["business_group_location"]
    # Made-up log rows: plain, lower-case and commented statements, a date-only scope,
    # commands, unknown tables and columns, an impossible date and a NULL statement.
    statements = {
        1: f"SELECT * FROM ledger_entries WHERE business_date = '{day}' AND business_group_location = '{loc}'",
        2: f"select e.entry_id, e.amount from ledger_entries e -- note\nwhere e.business_date = '{day}' "
        f"and e.business_group_location = '{loc}' and e.amount > 0;",
        3: f"SELECT entry_id, entry_id FROM ledger_entries WHERE business_date = '{day}'",
        4: "INSERT INTO ledger_copy SELECT * FROM ledger_entries",
        5: f"SELECT * FROM gl_accounts WHERE business_date = '{day}'",
        6: f"SELECT no_such_column FROM ledger_entries WHERE business_date = '{day}'",
        7: "SELECT * FROM ledger_entries WHERE business_date = '2026-13-45'",
        8: None,
        9: f"SELECT entry_id FROM ledger_entries WHERE business_group_location = '{loc}' AND entry_id < 0",
    }
    log = spark.createDataFrame(list(statements.items()), "query_id bigint, statement_text string")
    out = tempfile.mkdtemp(prefix="scoped-test-", dir="/tmp")
    results, outcomes = scoped.run_scoped_queries(spark, log, {"ledger_entries": ledger}, out, batch=2)

    errors = {r["query_id"]: r["error"] for r in outcomes.collect()}
    assert set(errors) == set(statements)
    # The impossible date literal fails the statement's own comparison (ANSI casts).
    assert {q for q, e in errors.items() if e} == {4, 5, 6, 7, 8}
    assert "gl_accounts" in errors[5]

    rows = results.collect()
    by_query = {}
    for r in rows:
        if r["error"] is None:
            by_query.setdefault(r["query_id"], []).append(r["row_json"])
    # Failed statements appear once, with the error and no row.
    assert Counter(r["query_id"] for r in rows if r["error"]) == Counter({4: 1, 5: 1, 6: 1, 7: 1, 8: 1})

    # The same statements over the whole table, in DuckDB; they filter on their own partition.
    oracle = {
        1: statements[1],
        2: f"SELECT entry_id FROM ledger_entries WHERE business_date = '{day}' "
        f"AND business_group_location = '{loc}' AND amount > 0",
        3: f"SELECT entry_id FROM ledger_entries WHERE business_date = '{day}'",
    }
    for query_id, sql in oracle.items():
        _, expected = duckdb_rows(tiny, f"SELECT entry_id FROM ({sql}) q")
        assert _ids(by_query[query_id]) == Counter(r[0] for r in expected), query_id
    assert by_query[1] and len(by_query[3]) >= len(by_query[1])
    # Repeated column names are kept in the JSON text.
    assert by_query[3][0].count('"entry_id"') == 2
    # An empty result has no rows.
    assert 9 not in by_query
    scopes = {(r["query_id"], r["scope_date"], r["scope_location"]) for r in rows if r["query_id"] == 3}
    assert scopes == {(3, busiest["business_date"], None)}


def test_outcome_summary_counts_each_statement_once_per_table(spark):
    # Made-up log: two users, a statement reading two tables, a failing one and an empty result.
    ledger = spark.createDataFrame(
        [(1, "2026-10-15", "NORTH"), (2, "2026-10-15", "NORTH"), (3, "2026-10-16", "SOUTH")],
        "entry_id bigint, business_date string, business_group_location string",
    ).withColumn("business_date", F.to_date("business_date"))
    log = spark.createDataFrame(
        [
            (1, "ann", "SELECT * FROM ledger_entries WHERE business_date = '2026-10-15' "
                       "AND business_group_location = 'NORTH'"),
            (2, "ann", "SELECT * FROM ledger_entries l JOIN gl_accounts g ON l.entry_id = g.id"),
            (3, "bob", "SELECT * FROM ledger_entries WHERE business_date = '2026-10-16' AND entry_id > 99"),
            (4, "bob", "DROP TABLE ledger_entries"),
        ],
        "query_id bigint, user_name string, statement_text string",
    )
    out = tempfile.mkdtemp(prefix="scoped-test-", dir="/tmp")
    results, outcomes = scoped.run_scoped_queries(spark, log, {"ledger_entries": ledger}, out)
    summary = {
        (r["user_name"], r["table_name"]): (r["statements"], r["succeeded"], r["failed"], r["with_rows"], r["result_rows"])
        for r in scoped.statement_outcome_summary(log, outcomes, results).collect()
    }
    assert summary == {
        ("ann", "ledger_entries"): (2, 1, 1, 1, 2),
        ("ann", "gl_accounts"): (1, 0, 1, 0, 0),
        ("bob", "ledger_entries"): (1, 1, 0, 0, 0),
        # A command reads no table.
        ("bob", "(none)"): (1, 0, 1, 0, 0),
    }


def test_views_of_the_session_are_left_as_they_were(spark, tiny):
    ledger = spark.read.parquet(f"{tiny}/ledger_entries.parquet")
    log = spark.read.parquet(f"{tiny}/query_log.parquet").limit(5)
    ledger.createOrReplaceTempView("ledger_entries")
    scoped.run_scoped_queries(spark, log, {"ledger_entries": ledger}, scratch_path(spark, "views"))
    assert spark.table("ledger_entries").count() == ledger.count()
    spark.catalog.dropTempView("ledger_entries")
    scoped.run_scoped_queries(spark, log, {"ledger_entries": ledger}, scratch_path(spark, "views"))
    assert not spark.catalog.tableExists("ledger_entries")


def test_statements_of_one_text_are_planned_once_and_return_the_same_rows(spark, tiny, monkeypatch):
    ledger = spark.read.parquet(f"{tiny}/ledger_entries.parquet")
    scopes = ledger.where("business_group_location IS NOT NULL").select("business_date", "business_group_location").distinct()
    # Made-up statements: what follows WHERE, a comment, a second literal or a missing column must not mix up the rows.
    texts = [
        "SELECT * FROM ledger_entries WHERE business_date = '{0}' AND business_group_location = '{1}' /* {2} */;",
        "select entry_id, entry_id from ledger_entries where business_date = '{0}' or entry_id < 5 -- no. {2}",
        "SELECT status FROM ledger_entries WHERE business_group_location='{1}' GROUP BY status",
        "SELECT entry_id FROM ledger_entries WHERE entry_id < 30 -- business_date = '{0}'",
        "SELECT business_date = '{0}' FROM ledger_entries WHERE business_group_location = '{1}'",
        "SELECT query_id FROM ledger_entries WHERE business_date = '{0}'",
        "SELECT entry_id FROM ledger_entries WHERE business_date = '{0}' AND status <> 'VOID'",
    ]
    asked = [text.format(*scope, i) for text in texts for i, scope in enumerate(scopes.orderBy("business_date", "business_group_location").limit(6).collect())]
    log = spark.createDataFrame(list(enumerate(asked)), "query_id bigint, statement_text string")
    planned = []
    plan_one = scoped.json_rows_sql
    monkeypatch.setattr(scoped, "json_rows_sql", lambda text, *scope: planned.append(text) or plan_one(text, *scope))

    def run():
        planned.clear()
        frames = scoped.run_scoped_queries(spark, log, {"ledger_entries": ledger}, tempfile.mkdtemp(prefix="scoped-test-", dir="/tmp"))
        return [Counter(tuple(r)[:4] for r in df.where("error IS NULL").collect()) for df in frames], len(planned)

    together, few = run()
    monkeypatch.setattr(scoped, "shared_text", lambda *columns: F.lit(None).cast("string"))
    alone, many = run()
    assert together == alone and together[0]
    assert many == len(asked) and few == many - 3 * 6


def test_equal_statements_are_run_once_and_commands_not_planned_for_a_summary(spark, monkeypatch):
    ledger = spark.range(40).selectExpr("id AS entry_id", "date'2026-10-15' + CAST(id % 2 AS int) AS business_date", "'NORTH' AS business_group_location")
    # Made-up log: two users ask for the same two days again and again, and both run a command.
    ask = "SELECT * FROM ledger_entries WHERE business_date = '2026-10-{0}' -- no. {1}"
    log = [(i, "ann" if i % 3 else "bob", ask.format(15 + i % 2, i)) for i in range(30)]
    log += [(30, "ann", "/* nightly */ INSERT INTO ledger_entries SELECT * FROM ledger_entries"), (31, "bob", "drop TABLE ledger_entries")]
    log = spark.createDataFrame(log, "query_id bigint, user_name string, statement_text string")
    planned = []
    plan_one = scoped.json_rows_sql
    monkeypatch.setattr(scoped, "json_rows_sql", lambda text, query_id, *scope: planned.append(query_id) or plan_one(text, query_id, *scope))

    def run(**how):
        out = tempfile.mkdtemp(prefix="scoped-test-", dir="/tmp")
        results, outcomes = scoped.run_scoped_queries(spark, log, {"ledger_entries": ledger}, out, **how)
        return results, outcomes, Counter(map(tuple, scoped.statement_outcome_summary(log, outcomes, results).collect()))

    stored, outcomes, summary = run(brief=True)
    assert not planned
    results, _, same = run()
    assert sorted(planned) == [30, 31]
    assert results.where("error IS NULL").count() == 30 * 20
    assert stored.where("error IS NULL").count() == 2 * 20
    assert {r["query_id"]: r["error"] for r in outcomes.where("error IS NOT NULL").collect()} == {30: "not a query: INSERT", 31: "not a query: DROP"}
    assert summary == same
    assert ("ann", "ledger_entries", 21, 20, 1, 20, 400) in summary and ("bob", "ledger_entries", 10, 10, 0, 10, 200) in summary
