from cardwatch import schemas
from cardwatch.streaming.dimensions import prepare_upserts, upsert
from tests.support.compare import to_multiset
from tests.support.rows import TODAY, make_table_df, write_tables


def test_upsert_rewrites_and_returns_only_changed_rows(spark, tmp_path, warehouse):
    existing_rows = [
        ("7", None, "old"),
        *[(str(key), None, "old") for key in range(50)],
    ]
    warehouse.start_from(
        write_tables(tmp_path / "tables", dim_accounts=existing_rows),
        schemas.DIM_ACCOUNTS,
    )
    prepare_upserts(warehouse, schemas.ACCOUNTS)
    incoming_rows = [
        (str(key), None, "new" if key == 7 else "old", None, TODAY) for key in range(50)
    ]
    with warehouse.update() as draft:
        changed_df = upsert(
            schemas.ACCOUNTS,
            draft,
            make_table_df(spark, schemas.DIM_ACCOUNTS, incoming_rows),
        )
    assert set(to_multiset(changed_df, "account_num")) == {"7"}
    assert to_multiset(warehouse.read(schemas.DIM_ACCOUNTS), "client") == {
        "old": 49,
        "new": 2,
    }
    assert warehouse.read(schemas.DIM_ACCOUNTS.withdrawals).count() == 2
