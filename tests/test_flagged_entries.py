"""Listed entries add up to each rule's count, and rules that fail at run time fail alone."""

from collections import Counter

import pytest

from opslens import jobs


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_flagged_entries_add_up_to_the_counts(spark, request, folder):
    base = request.getfixturevalue(folder)
    ledger = spark.read.parquet(f"{base}/ledger_entries.parquet").collect()
    stored, entries = Counter(r["entry_id"] for r in ledger), {r["entry_id"]: r for r in ledger}
    items = {r["ID"]: r for r in jobs._rules(spark, base).collect()}
    counts = {r["ID"]: r["dq_count"] for r in jobs.dq_rule_counts(spark, base).collect() if items[r["ID"]]["ITEM_NAME"] == "ledger_entries"}
    found = jobs.dq_flagged_entries(spark, base).collect()
    assert found == sorted(found, key=lambda r: (r["ID"], r["business_date"], r["entry_id"]))
    assert len({(r["ID"], r["entry_id"]) for r in found}) == len(found)
    listed = Counter()
    for r in found:
        listed[r["ID"]] += stored[r["entry_id"]]
        value = entries[r["entry_id"]].asDict().get(r["column_name"])
        assert isinstance(value, bool) or r["value"] == (None if value is None else str(value))
    assert set(listed) <= {rule for rule, n in counts.items() if n}
    by_entry = [rule for rule, n in counts.items() if n is not None and not items[rule]["DIMENSION_KEY"]]
    assert by_entry and all(listed[rule] == counts[rule] for rule in by_entry)
    by_key = [rule for rule, n in counts.items() if n and items[rule]["DIMENSION_KEY"]]
    assert all(listed[rule] >= 2 * counts[rule] for rule in by_key)
