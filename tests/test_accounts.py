"""Merging accounts equals its SQL statement, moves every row and leaves nothing to merge."""

import pytest

from encore.operators.accounts import MERGED_ACCOUNTS_SQL, NAMING
from encore.plans.accounts import merge_duplicate_accounts
from encore.sources import store
from encore.sources.tables import SourceTables
from tests.conftest import assert_same
from tests.tables import make_folder


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(merge_duplicate_accounts(spark, path), path, MERGED_ACCOUNTS_SQL)


def test_rows_name_the_kept_account(spark, scratch, tmp_path):
    # Addresses made up for this test.
    emails = {5: "ann@example.com", 3: " Ann@Example.com ", 9: "ANN@example.com", 4: None, 6: None, 7: "  ", 8: "", 2: "bob@example.com"}
    tables = {"listeners": [{"userid": u, "email": e} for u, e in emails.items()]}
    tables |= {t: [{c: u} for u in (3, 5, 5, 9, 2, 77, None)] for t, c in NAMING.items()}
    root = str(tmp_path / "merged")
    found = merge_duplicate_accounts(spark, make_folder(tables, scratch), root)
    assert sorted(map(tuple, found.collect())) == [(5, 3, 14), (9, 3, 7)]
    after = store.current_version(spark, root)
    written = SourceTables(spark, after)
    assert {r.userid: r.email for r in written["listeners"].collect()} == {u: e for u, e in emails.items() if u not in (5, 9)}
    for table, column in NAMING.items():
        assert sorted((r[column] for r in written[table].collect()), key=repr) == sorted([3, 3, 3, 3, 2, 77, None], key=repr)
    assert merge_duplicate_accounts(spark, after).count() == 0
