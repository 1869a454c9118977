"""The shuffle partition count for merging dimensions scales with the combined size of all sources."""

import re

from starmill import session, tables
from starmill.loads import consolidation
from starmill.periods import AS_OF
from tests.support import to_multiset, write_feeds


def test_dimension_merge_partitions_scale_with_total_source_rows(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    # Synthetic customers, identical in both sources.
    feeds = write_feeds(
        tmp_path / "feeds",
        crm_cust_info=[(n, f"KD{n}", "A", "B", "S", "F", None) for n in range(100)],
    )
    merged = {}
    original_assign_keys = consolidation.assign_surrogate_keys

    def spy_assign_keys(df, order, key):
        return original_assign_keys(merged.setdefault(key, df), order, key)

    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(consolidation, "assign_surrogate_keys", spy_assign_keys)
    consolidation.consolidate(
        warehouse, dict.fromkeys(["east", "west"], consolidation.Source(feeds)), AS_OF
    )

    merged["customer_key"].explain()
    assert re.search(r"hashpartitioning\(cst_id#\w+, 20\)", capsys.readouterr().out)
    assert session.shuffle_partitions(spark) == 8
    stored = warehouse.read(tables.gold("dim_customers")).select(
        "customer_key", "source", "customer_id"
    )
    assert to_multiset(stored) == to_multiset(
        (n + 1, "east" if n < 100 else "west", n % 100) for n in range(200)
    )
